"""Correlations between all pairs of columns, using the rows where both are non-null.

Each task reduces its rows to a few square matrices using four matrix products. These partial
aggregates merge exactly, so one scan is enough and no input rows are shuffled.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagwright.functions.values import to_double_array, quoted
from lagwright.operators.batches import iter_chunks, to_matrix
from lagwright.sources.tables import create_small_dataframe

# Partial aggregates are first merged into this many buckets to limit what the driver collects.
_LANES = 16

# Guard against catastrophic cancellation: recompute a pair separately if centring leaves at most
# this fraction of its sum of squares.
_CANCELLATION_THRESHOLD = 1e-4


class _Pairs(NamedTuple):
    """Pairwise statistics: ``[i, j]`` describes column ``i`` where ``i`` and ``j`` are non-null.

    ``norm`` is the L2 norm of the deviations from ``mean``, and is exactly 0 for a constant column.
    """

    n_rows: np.ndarray
    mean: np.ndarray
    norm: np.ndarray
    correlation: np.ndarray

    def merge(self, other: "_Pairs") -> "_Pairs":
        n_rows = self.n_rows + other.n_rows
        delta = other.mean - self.mean
        other_weight = _safe_divide(other.n_rows, n_rows)
        delta_norm = delta * np.sqrt(self.n_rows * other_weight)
        norm = np.hypot(np.hypot(self.norm, other.norm), delta_norm)
        self_ratio, other_ratio, delta_ratio = (
            _safe_divide(x, norm) for x in (self.norm, other.norm, delta_norm)
        )
        correlation = (
            self.correlation * self_ratio * self_ratio.T
            + other.correlation * other_ratio * other_ratio.T
        )
        return _Pairs(
            n_rows,
            self.mean + delta * other_weight,
            norm,
            correlation + delta_ratio * delta_ratio.T,
        )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and Pearson ``correlation`` for each ``feature`` and later ``other_feature``.

    The correlation is null if either column is constant on the rows where both are non-null.
    """
    shape = len(_Pairs._fields), len(columns), len(columns)

    def merge_summaries(summaries: Iterable[_Pairs]) -> _Pairs:
        return reduce(_Pairs.merge, summaries, _Pairs(*np.zeros(shape)))

    def merge_and_serialise(summaries: Iterable[_Pairs]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"pairs": [np.array(merge_summaries(summaries)).tobytes()]}
        )

    def deserialise(batches: Iterable[pa.RecordBatch]) -> Iterator[_Pairs]:
        for batch in batches:
            for buffer in batch["pairs"].to_pylist():
                yield _Pairs(*np.frombuffer(buffer).reshape(shape))

    def summarise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_serialise(
            _summarise(to_matrix(chunk["values"])) for chunk in iter_chunks(batches)
        )

    def merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_and_serialise(deserialise(batches))

    values_df = df.selectExpr(f"{to_double_array(map(quoted, columns))} AS values")
    partials_df = values_df.mapInArrow(summarise_partition, "pairs binary")
    buckets = partials_df.withColumn("lane", F.spark_partition_id() % _LANES).groupBy(
        "lane"
    )
    stats = merge_summaries(
        deserialise(
            buckets.applyInArrow(merge_bucket, "pairs binary").toArrow().to_batches()
        )
    )

    indices = np.triu_indices(len(columns), 1)
    names = np.array(columns, dtype=object)
    has_variance = (stats.norm > 0) & (stats.norm.T > 0)
    correlation = np.where(has_variance, stats.correlation.clip(-1, 1), np.nan)
    return create_small_dataframe(
        df.sparkSession,
        zip(
            names[indices[0]],
            names[indices[1]],
            stats.n_rows[indices].astype(int),
            correlation[indices],
        ),
        "feature string, other_feature string, n_rows bigint, correlation double",
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator == 0, np.inf, denominator)


def _summarise(values: np.ndarray) -> _Pairs:
    is_present = ~np.isnan(values)
    origin = values[is_present.argmax(axis=0), np.arange(values.shape[1])]
    offsets = np.where(is_present, values - origin, 0.0)
    scale = np.abs(offsets).max(axis=0)
    offsets = _safe_divide(offsets, scale)
    mask = is_present.astype(float)

    n_rows = mask.T @ mask
    sums = offsets.T @ mask
    sum_squares = (offsets**2).T @ mask
    mean = _safe_divide(sums, n_rows)
    norm = np.sqrt(np.maximum(sum_squares - sums * mean, 0))
    stats = _Pairs(
        n_rows,
        np.where(n_rows > 0, origin[:, None] + scale[:, None] * mean, 0.0),
        scale[:, None] * norm,
        _safe_divide(offsets.T @ offsets - sums * mean.T, norm * norm.T),
    )
    if is_present.all():
        return stats

    # A column's origin or scale may come from rows excluded from a pair, which can lose precision.
    is_unstable = (
        (norm**2 <= _CANCELLATION_THRESHOLD * sum_squares + 1e-200)
        & (scale[:, None] > 0)
        & (n_rows > 0)
    )
    for pair in np.argwhere(np.triu(is_unstable | is_unstable.T, 1)):
        pair_stats = _summarise(values[:, pair][is_present[:, pair].all(axis=1)])
        for matrix, pair_matrix in zip(stats, pair_stats, strict=True):
            matrix[pair, pair[::-1]] = pair_matrix[[0, 1], [1, 0]]
    return stats
