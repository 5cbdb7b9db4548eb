"""Tests that window results do not depend on how groups are split into blocks."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagwright.operators.history import with_history
from lagwright.operators.ordering import BLOCK_COLUMN, OrderedGroups, get_last_rows
from lagwright.session import BLOCK_ROWS_SETTING
from tests.support import assert_same_rows, settings

KEYS, ORDER = ["key"], ["step", "id"]


@pytest.fixture(scope="module")
def rows(spark) -> DataFrame:
    """Build many small groups and two large ones, one with a null key and a single step value."""
    rng = np.random.default_rng(0)
    keys = (
        ['large "\\\n'] * 2_000
        + [None] * 1_500
        + [f"small {n}" for n in range(50)] * 10
    )
    steps = np.r_[
        rng.integers(-(2**62), 2**62, 2_000), [5] * 1_500, rng.integers(9, size=500)
    ]
    values = np.where(rng.random(4_000) < 0.1, np.nan, rng.integers(100, size=4_000))
    pdf = pd.DataFrame(
        {"id": rng.permutation(4_000).astype(str), "key": keys, "step": steps}
    )
    return spark.createDataFrame(pdf.assign(value=values)).replace(np.nan, None)


def test_groups_within_block_size_are_not_split(rows):
    assert OrderedGroups.of(rows, KEYS, ORDER).is_cut is None


def test_large_groups_are_split_into_blocks_within_size_limit(rows, strained):
    block_sizes = (
        OrderedGroups.of(rows, KEYS, ORDER)
        .blocks.groupBy("key", BLOCK_COLUMN)
        .count()
        .toPandas()
    )
    assert block_sizes["count"].max() <= 250
    assert block_sizes["count"].sum() == 3_500


@pytest.mark.parametrize("limit", [20, 700])
def test_look_back_spans_multiple_blocks(spark, rows, limit):
    def build_columns(window) -> dict:
        rolling_sum = F.sum("value").over(window.rowsBetween(-45, -1))
        return {"far": F.lag("value", 45).over(window), "recent": rolling_sum}

    with settings(spark, {BLOCK_ROWS_SETTING: str(limit)}):
        actual = OrderedGroups.of(rows, KEYS, ORDER).look_back(
            45, ["value"], build_columns
        )
    assert_same_rows(
        actual,
        rows.withColumns(build_columns(Window.partitionBy(*KEYS).orderBy(*ORDER))),
    )


@pytest.mark.parametrize("keys", [KEYS, []])
@pytest.mark.parametrize("inclusive", [True, False])
def test_running_totals_accumulate_across_blocks(rows, strained, keys, inclusive):
    window = Window.partitionBy(*keys).orderBy(*ORDER)
    window = window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    actual = OrderedGroups.of(rows, keys, ORDER).accumulate({"value": F.sum}, inclusive)
    assert_same_rows(actual, rows.withColumn("value", F.sum("value").over(window)))


def test_by_step_handles_negative_and_positive_steps(spark, strained):
    steps = spark.range(-900, 900, 7).withColumn("total", F.col("id"))
    actual = OrderedGroups.by_step(steps, [], "id").accumulate({"total": F.sum})
    assert_same_rows(
        actual, steps.withColumn("total", F.sum("id").over(Window.orderBy("id")))
    )


def test_get_last_rows_matches_pandas_tail(rows):
    expected = rows.toPandas().sort_values(ORDER).groupby("key", dropna=False).tail(3)
    assert_same_rows(get_last_rows(rows, KEYS, ORDER, 3), expected)


def test_history_uses_row_offsets_and_requires_full_windows(spark):
    steps = [1, 2, 3, 5, 6, 7, 8, 9, 10]
    targets = [1.0, 2.0, 4.0, 8.0, None, 0.1, 0.1, 0.1, 9.0]
    series = spark.createDataFrame(
        [(str(step), "s", step, target) for step, target in zip(steps, targets)],
        "id string, key string, ts_index bigint, y_target double",
    )
    features = (
        with_history(series, ["key"], lags=[1], windows=[3])
        .orderBy("ts_index")
        .collect()
    )
    assert [row.lag_1 for row in features] == [None, *targets[:-1]]
    expected_means = [None] * 3 + [7 / 3, 14 / 3] + [None] * 3 + [0.1]
    assert [row.rolling_mean_3 for row in features] == pytest.approx(expected_means)
    assert [row.rolling_std_3 for row in features[3:5]] == pytest.approx(
        [1.527525, 3.055050]
    )
    assert features[-1].rolling_std_3 == 0
