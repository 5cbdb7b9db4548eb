"""Compute weighted correlations between many features and the target in a single scan.

Unpivoting to one row per feature costs far more than the arithmetic. Instead, tasks aggregate all
features of a batch at once, centered on the batch means, and Spark merges the partial aggregates.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagwright.functions.values import to_double_array
from lagwright.operators.batches import iter_chunks, to_matrix, to_vector
from lagwright.sources.scratch import materialize

# Row count, total weight, means of feature x and target y, centered product sums, and min/max.
_PARTIAL_STATS = (
    "n",
    "w",
    "x",
    "y",
    "xx",
    "yy",
    "xy",
    "x_min",
    "x_max",
    "y_min",
    "y_max",
)


def _partial_sums(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Compute ``_PARTIAL_STATS`` per column of ``x``, skipping NaNs and non-positive weights."""
    is_valid = ~np.isnan(x) & (~np.isnan(y) & (weight > 0))[:, None]
    w = np.where(is_valid, weight[:, None], 0.0)
    w_sum = w.sum(axis=0)
    means, deviations, extrema = [], [], []
    for variable in (x, y[:, None]):
        values = np.where(is_valid, variable, 0.0)
        means.append(np.einsum("ij,ij->j", w, values) / np.where(w_sum > 0, w_sum, 1.0))
        deviations.append(values - means[-1])
        extrema.append(values.min(axis=0, where=is_valid, initial=np.inf))
        extrema.append(values.max(axis=0, where=is_valid, initial=-np.inf))
    dx, dy = deviations
    products = [
        np.einsum("ij,ij,ij->j", w, a, b) for a, b in ((dx, dx), (dy, dy), (dx, dy))
    ]
    return [is_valid.sum(axis=0, dtype=float), w_sum, *means, *products, *extrema]


def weighted_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the valid row count and weighted Pearson correlation for each horizon and feature.

    A row is valid for a feature if the feature and target are present and the weight is positive.
    The correlation is null if either variable is constant over those rows.
    """

    def aggregate_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            x = to_matrix(chunk["x"])
            horizons, y, weight = (
                to_vector(chunk[name]) for name in chunk.column_names[:3]
            )
            for horizon in np.unique(horizons):
                mask = horizons == horizon
                stats = _partial_sums(x[mask], y[mask], weight[mask])
                keys = [np.full(len(features), horizon), list(features)]
                yield pa.record_batch(
                    [*keys, *stats], names=["horizon", "feature", *_PARTIAL_STATS]
                )

    keys = ["horizon", "feature"]
    schema = ", ".join(
        [
            "horizon int",
            "feature string",
            *(f"{name} double" for name in _PARTIAL_STATS),
        ]
    )
    input_df = df.selectExpr(
        "horizon", "y_target", "weight", f"{to_double_array(features)} AS x"
    )
    partials_df = materialize(input_df.mapInArrow(aggregate_chunks, schema))
    means_df = partials_df.groupBy(*keys).agg(
        F.expr("try_divide(sum(w * x), sum(w)) AS x0"),
        F.expr("try_divide(sum(w * y), sum(w)) AS y0"),
    )
    xx = "sum(xx + w * (x - x0) * (x - x0))"
    yy = "sum(yy + w * (y - y0) * (y - y0))"
    xy = "sum(xy + w * (x - x0) * (y - y0))"
    has_variance = "min(x_min) < max(x_max) AND min(y_min) < max(y_max)"
    return (
        partials_df.join(means_df, keys)
        .groupBy(*keys)
        .agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.expr(
                f"if({has_variance}, try_divide({xy}, sqrt({xx}) * sqrt({yy})), NULL) AS correlation"
            ),
        )
    )
