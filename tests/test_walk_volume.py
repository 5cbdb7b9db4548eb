"""Tests that sequential forecasts and their inputs scale within task memory and broadcast limits."""

import re

from lagwright.operators.sequential import ridge_predictor, walk
from lagwright.operators.target_means import point_in_time_means, compute_target_totals
from tests.support import physical_plan


def test_partition_count_scales_with_row_count(spark, strained):
    future_df = spark.range(300_000).selectExpr(
        "id", "id DIV 99 k", "id ts_index", "array(0D) inputs"
    )
    history_df = future_df.selectExpr("id", "k", "ts_index", "0D AS y_target").filter(
        "id = 0"
    )
    plan = physical_plan(walk(history_df, future_df, ridge_predictor(None), ["k"]))
    assert int(re.search(r"hashpartitioning\(k#\w+, (\d+)\)", plan)[1]) >= 300


def test_point_in_time_means_include_only_requested_time_steps(spark):
    df = spark.range(9).selectExpr(
        "'c' code", "'s' sub_category", "id ts_index", "id y_target"
    )
    totals_df = compute_target_totals(df, "ts_index")
    means_df = point_in_time_means(totals_df, at=totals_df.filter("ts_index = 5")).table
    assert sorted(means_df.collect()) == [
        ("code", "c", 5, 2.0),
        ("sub_category", "s", 5, 2.0),
    ]


def test_sequential_forecast_uses_one_shuffle_and_no_joins(spark):
    future_df = spark.range(99).selectExpr(
        "id", "id % 3 k", "99 + id ts_index", "array(0D) inputs"
    )
    history_df = spark.range(99).selectExpr(
        "id", "id % 3 k", "id ts_index", "0D AS y_target"
    )
    plan = physical_plan(walk(history_df, future_df, ridge_predictor(None), ["k"]))
    assert "Join" not in plan and plan.count("Exchange") == 1
