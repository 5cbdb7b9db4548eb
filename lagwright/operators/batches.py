"""Moving between Arrow batches and NumPy arrays inside a task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_ROWS = 20_000


def to_vector(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column as an array, with NaN for null."""
    return column.to_numpy(zero_copy_only=False)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The non-null, equally long lists of a column as the rows of a matrix."""
    return to_vector(pc.list_flatten(column)).reshape(
        len(column) - column.null_count, -1
    )


def to_columns(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """``to_matrix`` transposed, with the values at each position of the lists side by side."""
    return np.ascontiguousarray(to_matrix(column).T)


def to_list_array(rows: Sequence[np.ndarray]) -> pa.Array:
    """Arrays of doubles as a list column, with null for NaN."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.array(np.concatenate(rows), from_pandas=True)
    )


def compress_matrix(values: np.ndarray) -> bytes:
    """Doubles without loss in little space: like bytes of like columns are put side by side."""
    planes = np.ascontiguousarray(values).view(np.uint8).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def decompress_matrix(packed: bytes, n_rows: int, width: int) -> np.ndarray:
    """The inverse of ``compress_matrix``."""
    planes = np.frombuffer(
        pa.decompress(packed, 8 * n_rows * width, "zstd"), dtype=np.uint8
    )
    return planes.reshape(-1, n_rows).T.copy().view(float)


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """A partition in pieces that are large enough to vectorise and small enough to hold."""
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        n_rows += batch.num_rows
        if n_rows >= CHUNK_ROWS:
            yield pa.Table.from_batches(pending)
            pending, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(pending)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of a partition one at a time, for tables in which a row holds a block of values."""
    for batch in batches:
        for index in range(batch.num_rows):
            yield from batch.slice(index, 1).to_pylist()


def group_starts(rows: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """The first row of each group, in rows that are sorted by ``keys``."""
    changes = np.zeros(rows.num_rows - 1, dtype=bool)
    for key in keys:
        codes = pc.dictionary_encode(
            rows[key].combine_chunks(), null_encoding="encode"
        ).indices
        changes |= np.diff(to_vector(codes)) != 0
    return np.flatnonzero(np.concatenate([[True], changes]))


def iter_key_runs(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.Table]]:
    """The key values and the rows of each stretch of a partition in which the keys stay equal."""
    parts = (
        (
            tuple(chunk[key][start].as_py() for key in keys),
            chunk.slice(start, end - start),
        )
        for chunk in iter_chunks(batches)
        for start, end in pairwise([*group_starts(chunk, keys), chunk.num_rows])
    )
    for key, own in groupby(parts, itemgetter(0)):
        yield key, pa.concat_tables(rows for _, rows in own)


def split_by_keys(
    rows: pa.Table, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.Table]]:
    """The key values and the rows of each group in a chunk."""
    if keys:
        rows = rows.sort_by([(key, "ascending") for key in keys])
    for start, end in pairwise([*group_starts(rows, keys), rows.num_rows]):
        yield tuple(rows[key][start].as_py() for key in keys), rows.slice(
            start, end - start
        )
