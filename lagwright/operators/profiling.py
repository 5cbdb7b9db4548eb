"""Profiling statistics for table columns and panel keys, each computed in a single scan."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagwright.functions.values import finite_or_null, to_double_array, quoted
from lagwright.operators.batches import iter_chunks, to_matrix
from lagwright.schema import SERIES_KEYS
from lagwright.sources.tables import create_small_dataframe


def map_positions_to_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace ``position`` with its ``feature`` name, adding a row of nulls for unmatched features."""
    features_df = create_small_dataframe(
        df.sparkSession, enumerate(names), "position int, feature string"
    )
    return features_df.join(df, "position", "left").drop("position")


def list_columns(df: DataFrame) -> DataFrame:
    """Return the name, 1-based position and data type of each column."""
    columns = [
        (name, position, dtype)
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    schema = "column_name string, position int, data_type string"
    return create_small_dataframe(df.sparkSession, columns, schema)


def describe_columns(df: DataFrame) -> DataFrame:
    """Return ``list_columns`` plus ``n_missing``, the count of null, NaN and infinite values.

    Each row emits only the positions of its missing values. These are sparse, so counting them is
    cheaper than running one aggregate per column.
    """
    missing_exprs = []
    for position, (name, dtype) in enumerate(df.dtypes, start=1):
        value = (
            finite_or_null(quoted(name))
            if dtype in ("float", "double")
            else quoted(name)
        )
        missing_exprs.append(f"if({value} IS NULL, {position}, 0)")
    positions_df = df.selectExpr(
        f"array_remove(array({', '.join(missing_exprs)}), 0) AS positions"
    )
    missing_df = positions_df.select(F.explode_outer("positions").alias("position"))
    counts_df = missing_df.groupBy("position").agg(F.count("*").alias("n_missing"))
    profile_df = (
        list_columns(df).join(counts_df, "position", "left").fillna(0, "n_missing")
    )
    return profile_df.select("column_name", "position", "data_type", "n_missing")


def describe_keys(panel: DataFrame) -> DataFrame:
    """Return one row with each key's exact distinct count, ``n_rows``, time range and ``n_series``.

    Distinct counts ignore nulls, and ``n_series`` excludes any series with a null key.
    """
    series_stats = panel.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("n"),
        F.min("ts_index").alias("first"),
        F.max("ts_index").alias("last"),
    )
    return series_stats.selectExpr(
        *(f"count(DISTINCT {key}) AS {key}" for key in SERIES_KEYS),
        "zeroifnull(sum(n)) AS n_rows",
        "min(first) AS ts_min",
        "max(last) AS ts_max",
        f"count({', '.join(SERIES_KEYS)}) AS n_series",
    )


def column_ranges(
    df: DataFrame,
    columns: Sequence[str],
    lower_bound: np.ndarray | float = -np.inf,
    upper_bound: np.ndarray | float = np.inf,
) -> DataFrame:
    """Return the min, max, null count and out-of-bounds counts of each numeric column.

    In SQL this would need five aggregates per column, which take longer to compile than to run.
    """

    def profile_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            values = to_matrix(chunk["values"])
            yield pa.record_batch(
                {
                    "position": np.arange(len(columns)),
                    "min_value": pa.array(np.fmin.reduce(values), from_pandas=True),
                    "max_value": pa.array(np.fmax.reduce(values), from_pandas=True),
                    "n_rows": np.full(len(columns), len(values)),
                    "n_null": np.isnan(values).sum(axis=0),
                    "n_below": (values < lower_bound).sum(axis=0),
                    "n_above": (values > upper_bound).sum(axis=0),
                }
            )

    count_columns = ["n_rows", "n_null", "n_below", "n_above"]
    count_fields = ", ".join(f"{name} long" for name in count_columns)
    schema = f"position long, min_value double, max_value double, {count_fields}"
    totals = (
        df.selectExpr(f"{to_double_array(columns)} AS values")
        .mapInArrow(profile_chunks, schema)
        .groupBy("position")
        .agg(
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
    )
    return map_positions_to_features(totals, columns).fillna(0, count_columns)
