"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from lagwright.operators.bundling import bundle
from lagwright.operators.feature_sets import with_features, with_features_as_coded
from lagwright.operators.stacking import stack_panels
from lagwright.plans import exploration, features, ridge, scoring, steps
from lagwright.session import BLOCK_ROWS_SETTING
from lagwright.sources.tables import read_panels
from tests.support import physical_plan, settings


def count_shuffles_with_column(df, column: str) -> int:
    """Count the shuffles in the physical plan whose input includes ``column``."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan))


def test_history_features_share_one_shuffle_and_prune_raw_features(spark, odd_dir):
    plan = physical_plan(features.lag_rolling_features(spark, odd_dir))
    assert [plan.count(node) for node in ("Exchange", "Sort [", "Window [")] == [
        1,
        1,
        1,
    ]
    assert "feature_a" not in plan and "Python" not in plan


@pytest.mark.parametrize("derive", [with_features, with_features_as_coded])
@pytest.mark.parametrize("block_rows", [250, 50_000])
def test_wide_rows_are_read_and_shuffled_once(spark, odd_dir, derive, block_rows):
    with settings(spark, {BLOCK_ROWS_SETTING: str(block_rows)}):
        features_df = derive(stack_panels(*map(bundle, read_panels(spark, odd_dir))))
    assert count_shuffles_with_column(features_df, "raw_features") == 1
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^\]]*feature_a#", physical_plan(features_df)
            )
        )
        == 2
    )


def test_running_means_shuffle_wide_rows_once_without_broadcast(
    spark, odd_dir, strained
):
    features_df = with_features_as_coded(
        stack_panels(*map(bundle, read_panels(spark, odd_dir)))
    )
    assert count_shuffles_with_column(features_df, "raw_features") == 1
    assert "Broadcast" not in physical_plan(features_df)


def test_basic_features_shuffle_wide_rows_at_most_twice(spark, odd_dir, strained):
    train, test = features.build_basic_feature_tables(*read_panels(spark, odd_dir))
    assert [count_shuffles_with_column(df, "raw_features") for df in (train, test)] == [
        2,
        1,
    ]


def test_as_coded_training_table_is_scanned_without_shuffle(spark, odd_dir, strained):
    tables = ridge.with_all_time_means(
        features.store_features(*read_panels(spark, odd_dir))
    )
    assert "Exchange" not in physical_plan(tables.train)


def test_ridge_scoring_uses_no_shuffle_or_python_udf(spark, odd_dir):
    plan = physical_plan(steps.clip_predictions(spark, odd_dir))
    assert not re.search("Exchange|Python|Arrow", plan)


def test_entity_filter_is_pushed_down_to_scan(spark, odd_dir):
    plan = physical_plan(exploration.first_entity_slice(spark, odd_dir))
    assert re.search(r"PushedFilters: .*EqualTo\(code", plan)


def test_worst_series_applies_group_limit_before_shuffle(spark, odd_dir):
    plan = physical_plan(scoring.worst_series_by_error(spark, odd_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
