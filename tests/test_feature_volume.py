"""Tests that feature jobs minimize shuffling and storage of wide rows without changing results."""

import re
from pathlib import Path

import pytest

from lagwright.operators.bundling import bundle, bundle_if_complete
from lagwright.operators.feature_sets import with_features
from lagwright.operators.history import with_history
from lagwright.operators.stacking import stack_panels
from lagwright.plans import ridge
from lagwright.plans.features import store_features
from lagwright.schema import OBSERVATION_COLUMNS
from lagwright.session import BLOCK_ROWS_SETTING
from lagwright.sources.tables import read_panels, read_train
from tests.support import assert_same_rows, physical_plan, settings
from tests.test_query_plans import count_shuffles_with_column


def test_wide_rows_are_shuffled_once_when_means_cannot_be_broadcast(
    spark, odd_dir, strained
):
    features_df = with_features(stack_panels(*map(bundle, read_panels(spark, odd_dir))))
    assert count_shuffles_with_column(features_df, "raw_features") == 1


@pytest.mark.parametrize("block_rows", ["250", "50000"])
def test_duplicate_rows_get_same_means_without_broadcast(spark, odd_dir, block_rows):
    train = read_train(spark, odd_dir, OBSERVATION_COLUMNS)
    duplicated_df = train.union(train)
    mean_cols = ["id", "category_mean", "code_mean"]
    expected = with_features(duplicated_df).select(mean_cols).toArrow()
    overrides = {
        BLOCK_ROWS_SETTING: block_rows,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        assert_same_rows(with_features(duplicated_df).select(mean_cols), expected)


def test_raw_features_are_null_for_incomplete_training_rows(spark, odd_dir):
    train = read_train(spark, odd_dir)
    bundled_df = bundle_if_complete(train)
    assert_same_rows(
        bundled_df.select("id", "y_target"), train.select("id", "y_target")
    )
    assert_same_rows(
        bundled_df.dropna(subset="raw_features").select("id"),
        train.dropna().select("id"),
    )


def test_shuffle_partitions_scale_with_row_count(spark, strained):
    df = spark.range(500_000).selectExpr(
        "id", "id DIV 9 AS k", "id AS ts_index", "0D y_target"
    )
    plan = physical_plan(with_history(df, ["k"]))
    assert int(re.search(r"hashpartitioning\(k#\w+, (\d+)\)", plan)[1]) >= 500


def test_refit_stores_one_pair_of_feature_tables_at_a_time(spark, odd_dir, monkeypatch):
    written_files = []

    def store_features_spy(train, test):
        assert not any(path.exists() for path in written_files)
        tables = store_features(train, test)
        written_files.extend(
            Path(uri.removeprefix("file:")) for uri in tables.train.inputFiles()
        )
        assert written_files[-1].exists()
        return tables

    monkeypatch.setattr(ridge, "store_features", store_features_spy)
    refit_df = ridge.ridge_refit_with_releases(spark, odd_dir)
    assert not any(path.exists() for path in written_files)
    assert refit_df.dropna().count() > 0
