"""Approximate weighted quantiles in a single scan, with bounded rank error.

A sketch is a sorted sample taken at equal intervals of cumulative weight. Merging sketches and
resampling shifts any rank by at most half an interval. Each value goes through four merges (batch,
partition, bucket and group), so with 4,000 points the rank error is at most 0.05%.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lagwright.functions.values import to_double_array
from lagwright.operators.batches import (
    iter_chunks,
    split_by_keys,
    to_list_array,
    to_matrix,
    to_vector,
)

POINTS = 4_000

# Partition sketches are first merged within this many buckets to limit the fan-in of each merge.
_LANES = 1_024

_SKETCH_SCHEMA = "n_values bigint, weight_sum double, min_value double, max_value double, points array<double>"


class _QuantileSketch(NamedTuple):
    """Exact count, total weight, min and max, plus sorted sample points of equal weight."""

    n_values: int
    weight_sum: float
    min_value: float
    max_value: float
    points: np.ndarray


def _sample_points(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    probabilities = (np.arange(POINTS) + 0.5) / POINTS
    if (weights == weights[0]).all():
        values = np.sort(values)
        return (
            values
            if len(values) <= POINTS
            else values[(probabilities * len(values)).astype(int)]
        )
    order = np.argsort(values)
    cumulative = np.cumsum(weights[order])
    return values[order[cumulative.searchsorted(probabilities * cumulative[-1])]]


def _build_sketch(values: np.ndarray, weights: np.ndarray) -> _QuantileSketch:
    return _QuantileSketch(
        len(values),
        weights.sum(),
        values.min(),
        values.max(),
        _sample_points(values, weights),
    )


def _merge_sketches(sketches: Sequence[_QuantileSketch]) -> _QuantileSketch:
    n_values, weights, min_values, max_values, points = zip(*sketches)
    sizes = list(map(len, points))
    merged = _sample_points(
        np.concatenate(points), np.repeat(np.divide(weights, sizes), sizes)
    )
    return _QuantileSketch(
        sum(n_values), sum(weights), min(min_values), max(max_values), merged
    )


def _to_table(
    sketches_by_key: Mapping[tuple, Sequence[_QuantileSketch]], schema: pa.Schema
) -> pa.Table:
    *scalars, points = zip(
        *(
            (*key, *_merge_sketches(sketches))
            for key, sketches in sketches_by_key.items()
        )
    )
    return pa.table([*map(list, scalars), to_list_array(points)], schema=schema)


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    group_keys: Sequence[str] = (),
    weight: str = "1D",
) -> DataFrame:
    """Estimate the named quantiles per column and group, with exact count, weight, min and max.

    Columns are identified by ``position``. A column that is all null within a group has no output
    row for that group. Weights must be positive.
    """
    keys = [*group_keys, "position"]
    sketch_fields = StructType.fromDDL(f"position int, {_SKETCH_SCHEMA}").fields
    schema = StructType(
        [df.schema[key] for key in group_keys] + sketch_fields
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def sketch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketches = defaultdict(list)
        for chunk in iter_chunks(batches):
            for group, rows in split_by_keys(chunk, group_keys):
                weights = to_vector(rows["_weight"])
                for position, values in enumerate(to_matrix(rows["_values"]).T.copy()):
                    is_valid = ~np.isnan(values)
                    if is_valid.any():
                        sketch = _build_sketch(values[is_valid], weights[is_valid])
                        sketches[*group, position].append(sketch)
        if sketches:
            yield from _to_table(sketches, arrow_schema).to_batches()

    def merge_group(rows: pa.Table) -> pa.Table:
        key = tuple(rows[name][0].as_py() for name in keys)
        scalars = [to_vector(rows[name]) for name in _QuantileSketch._fields[:-1]]
        points = [to_vector(row.values) for row in rows["points"]]
        return _to_table(
            {key: list(map(_QuantileSketch, *scalars, points))}, arrow_schema
        )

    merged = (
        df.selectExpr(
            *group_keys,
            f"{to_double_array(columns)} AS _values",
            f"{weight} AS _weight",
        )
        .mapInArrow(sketch_partition, schema)
        .withColumn("lane", F.spark_partition_id() % _LANES)
        .groupBy(*keys, "lane")
        .applyInArrow(merge_group, schema)
        .groupBy(*keys)
        .applyInArrow(merge_group, schema)
    )
    quantiles = (
        f"element_at(points, greatest(CAST(ceil({probability}D * size(points)) AS INT), 1)) AS {name}"
        for name, probability in probabilities.items()
    )
    return merged.selectExpr("* EXCEPT (points)", *quantiles)
