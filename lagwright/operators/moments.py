"""Weighted means and co-moments: the sufficient statistics for fitting a linear model.

The moments of two sets of rows can be merged into those of their union. Each task therefore reduces
its rows with one matrix product, and a model can be refitted or updated without rescanning them.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructType

from lagwright.functions.values import condition_flags, to_double_array, quoted
from lagwright.operators.batches import (
    compress_matrix,
    decompress_matrix,
    iter_chunks,
    split_by_keys,
    to_list_array,
    to_matrix,
    to_vector,
)
from lagwright.schema import fields

# Partial results are pre-aggregated into this many buckets to limit what the driver collects.
_LANES = 16

# Maximum number of groups whose moments a task buffers at once (90 MB at 100 columns).
MAX_BUFFERED_GROUPS = 1_000


@dataclass(frozen=True)
class Moments:
    """Total weight, weighted means, and the weighted scatter matrix about those means."""

    weight: float
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, n_cols: int) -> "Moments":
        """Return the moments of an empty dataset."""
        return cls(0.0, np.zeros(n_cols), np.zeros((n_cols, n_cols)))

    @classmethod
    def of(cls, values: np.ndarray, weights: np.ndarray) -> "Moments":
        """Compute the moments of a matrix's rows. All weights must be positive."""
        if not len(values):
            return cls.empty(values.shape[1])
        # Subtract the first row so that a constant column has deviations of exactly 0.
        deviations = values - values[0]
        shift = weights @ deviations / weights.sum()
        deviations -= shift
        deviations *= np.sqrt(weights)[:, None]
        return cls(weights.sum(), values[0] + shift, deviations.T @ deviations)

    def __add__(self, other: "Moments") -> "Moments":
        if not self.weight or not other.weight:
            return self if self.weight else other
        weight = self.weight + other.weight
        ratio = other.weight / weight
        delta = other.mean - self.mean
        correction = np.outer(delta, delta) * (self.weight * ratio)
        return Moments(
            weight, self.mean + delta * ratio, self.scatter + other.scatter + correction
        )

    def flatten(self) -> np.ndarray:
        """Flatten the moments into a single array for shuffling or storage."""
        return np.concatenate([[self.weight], self.mean, self.scatter.ravel()])

    @classmethod
    def from_flat(cls, flat: np.ndarray) -> "Moments":
        """Restore moments from the output of ``flatten``."""
        n_cols = int(np.sqrt(len(flat)))
        return cls(
            flat[0], flat[1 : n_cols + 1], flat[n_cols + 1 :].reshape(n_cols, n_cols)
        )

    def to_bytes(self) -> bytes:
        """Serialize to half the size of ``flatten`` by using the scatter matrix's symmetry."""
        upper = self.scatter[_upper_triangle(len(self.mean))]
        return np.concatenate([[self.weight], self.mean, upper]).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, n_cols: int) -> "Moments":
        """Deserialize moments from the output of ``to_bytes``."""
        flat = np.frombuffer(data)
        upper_mask = _upper_triangle(n_cols)
        scatter = np.empty((n_cols, n_cols))
        scatter[upper_mask] = scatter.T[upper_mask] = flat[n_cols + 1 :]
        return cls(flat[0], flat[1 : n_cols + 1], scatter)


def _upper_triangle(n_cols: int) -> np.ndarray:
    return ~np.tri(n_cols, k=-1, dtype=bool)


def _weighted_rows(
    df: DataFrame, columns: Sequence[str], *extra_exprs: str
) -> DataFrame:
    values_sql = to_double_array(map(quoted, columns))
    return df.where("weight > 0").selectExpr(
        f"{values_sql} AS values", "weight", *extra_exprs
    )


def _read_partial_moments(data: bytes, n_rows: int | None, n_cols: int) -> Moments:
    """Deserialize moments if ``n_rows`` is None, otherwise compute them from compressed rows.

    The first column of the compressed rows holds the weights.
    """
    if n_rows is None:
        return Moments.from_bytes(data, n_cols)
    rows = decompress_matrix(data, n_rows, 1 + n_cols)
    return Moments.of(rows[:, 1:], rows[:, 0])


def _reduce_groups(
    partials_df: DataFrame, keys: Sequence[str], n_cols: int
) -> DataFrame:
    """Merge serialized or flattened partial results into one ``moments`` row per group."""
    schema = StructType(
        [partials_df.schema[key] for key in keys]
        + fields(ArrayType(DoubleType()), "moments")
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def merge_partials(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = Moments.empty(n_cols)
        for batch in batches:
            if "moments" in batch.schema.names:
                total = sum(map(Moments.from_flat, to_matrix(batch["moments"])), total)
            else:
                partials = zip(batch["part"].to_pylist(), batch["n_rows"].to_pylist())
                total = sum(
                    (_read_partial_moments(*partial, n_cols) for partial in partials),
                    total,
                )
        columns = [[value.as_py()] for value in key] + [
            to_list_array([total.flatten()])
        ]
        yield pa.record_batch(columns, schema=arrow_schema)

    return partials_df.groupBy(*keys).applyInArrow(merge_partials, schema)


def weighted_moments(
    df: DataFrame, columns: Sequence[str], predicates: Sequence[str] = ("true",)
) -> list[Moments]:
    """Compute the moments of positively weighted rows matching each SQL predicate, in one scan."""
    n_cols, n_subsets = len(columns), len(predicates)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: Moments.empty(n_cols))
        for chunk in iter_chunks(batches):
            values = to_matrix(chunk["values"])
            weights = to_vector(chunk["weight"])
            for subset, mask in enumerate(to_matrix(chunk["subsets"]).T):
                totals[subset] += Moments.of(values[mask], weights[mask])
        if totals:
            flat = to_list_array([total.flatten() for total in totals.values()])
            yield pa.record_batch({"subset": list(totals), "moments": flat})

    weighted_df = _weighted_rows(
        df, columns, f"{condition_flags(predicates)} AS subsets"
    )
    partials_df = weighted_df.mapInArrow(
        aggregate_partition, "subset long, moments array<double>"
    )
    bucketed_df = partials_df.withColumn("lane", F.spark_partition_id() % _LANES)
    collected = _reduce_groups(bucketed_df, ["subset", "lane"], n_cols).toArrow()
    totals = [Moments.empty(n_cols)] * n_subsets
    for subset, flat in zip(collected["subset"].to_pylist(), collected["moments"]):
        totals[subset] += Moments.from_flat(to_vector(flat.values))
        if cols_with_nulls := list(compress(columns, np.isnan(totals[subset].mean))):
            raise ValueError(
                f"rows to fit must be complete, but have nulls in {cols_with_nulls}"
            )
    return totals


def moments_by_group(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the flattened ``moments`` of each group, using rows with positive ``weight``.

    Each task pre-aggregates its large groups map-side and emits the rest as compressed rows.
    Regardless of a group's size, its reducer receives only a few partial results per map task.
    """
    weighted_df = _weighted_rows(df, columns, *keys)
    n_cols = len(columns)
    payload_schema = StructType.fromDDL("n_rows int, part binary")
    schema = StructType(
        [weighted_df.schema[key] for key in keys] + payload_schema.fields
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def to_record_batch(partials: Iterable[tuple]) -> pa.RecordBatch:
        records = [dict(zip(arrow_schema.names, partial)) for partial in partials]
        return pa.RecordBatch.from_pylist(records, arrow_schema)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for chunk in iter_chunks(batches):
            partials = []
            for key, group in split_by_keys(chunk, keys):
                values = to_matrix(group["values"])
                weights = to_vector(group["weight"])
                if key not in totals and len(group) < n_cols:
                    compressed = compress_matrix(np.column_stack([weights, values]))
                    partials.append((*key, len(group), compressed))
                    continue
                totals[key] = totals.pop(key, Moments.empty(n_cols)) + Moments.of(
                    values, weights
                )
                if len(totals) > MAX_BUFFERED_GROUPS:
                    lru_key = next(iter(totals))
                    partials.append((*lru_key, None, totals.pop(lru_key).to_bytes()))
            yield to_record_batch(partials)
        for key, total in totals.items():
            yield to_record_batch([(*key, None, total.to_bytes())])

    return _reduce_groups(
        weighted_df.mapInArrow(aggregate_partition, schema), keys, n_cols
    )
