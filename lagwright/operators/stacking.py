"""Helpers to union the training and test panels and split them again."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_test_flag(df: DataFrame, is_test: bool) -> DataFrame:
    """Add a constant ``is_test`` column, 0 or 1."""
    return df.withColumn("is_test", F.lit(int(is_test)))


def stack_panels(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both panels with an ``is_test`` flag, so that test rows can use training history.

    Columns missing from either panel are filled with nulls.
    """
    return with_test_flag(train, False).unionByName(
        with_test_flag(test, True), allowMissingColumns=True
    )


def unstack_panels(stacked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a stacked panel into training and test rows, dropping ``is_test``."""
    return (
        stacked.filter("is_test = 0").drop("is_test"),
        stacked.filter("is_test = 1").drop("is_test"),
    )


def time_order(df: DataFrame) -> tuple[str, ...]:
    """Return the sort columns within a series: time step, training first if stacked, then id."""
    return (
        ("ts_index", "is_test", "id") if "is_test" in df.columns else ("ts_index", "id")
    )
