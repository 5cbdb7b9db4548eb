"""Tests for schema validation, versioned outputs, and the files that jobs write."""

from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lagwright.plans import (
    features,
    features_sql,
    ingestion,
    maintenance,
    maintenance_sql,
    scoring,
)
from lagwright.plans.common_sql import MERGED_PANEL, TRAIN_HISTORY
from lagwright.plans.ingestion_sql import PANEL_SORT, PANEL_UPSERT
from lagwright.schema import FEATURE_SCHEMA, TEST_SCHEMA, TRAIN_SCHEMA, SchemaError
from lagwright.sources.feature_tables import read_feature_tables
from lagwright.sources.scratch import create_scratch_folder, scratch_scope
from lagwright.sources.store import VersionedTable, VersionedOutput
from lagwright.sources.tables import read_train
from tests import brute_force
from tests.support import assert_same_rows, run_sql, settings


def get_latest_version_path(spark, output_dir: Path, name: str) -> Path:
    return Path(VersionedOutput(spark, f"{output_dir}/{name}").latest())


def test_schema_validation_reports_all_invalid_columns_and_ignores_index(
    spark, odd_dir, tmp_path
):
    train = pd.read_parquet(f"{odd_dir}/panel_train.parquet").iloc[[5, 1, 3]]
    train.to_parquet(tmp_path / "panel_train.parquet", index=True)
    assert read_train(spark, str(tmp_path)).columns == TRAIN_SCHEMA.names
    invalid_train = train.drop(columns="feature_ch").astype({"ts_index": float})
    invalid_train.to_parquet(tmp_path / "panel_train.parquet")
    message = "panel_train: ts_index is double, expected bigint; feature_ch is absent"
    with pytest.raises(SchemaError, match=message):
        read_train(spark, str(tmp_path))


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), spark.range(1).schema)
    assert table.read().isEmpty()
    table.write(spark.range(3))
    failing_df = spark.range(9).selectExpr(
        "if(id = 8, raise_error('planted failure'), id) AS id"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="planted failure"):
        table.write(failing_df)
    assert table.read().count() == 3
    table.write(spark.range(5))
    table.write(spark.range(7), number=1)
    results = table.read(), table.read(before=1), table.read_all()
    assert [df.count() for df in results] == [5, 3, 8]


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    def to_local_path(uri: str) -> Path:
        return Path(uri.removeprefix("file:"))

    unscoped_dir = to_local_path(create_scratch_folder(spark))
    with scratch_scope(spark):
        scoped_dir = to_local_path(create_scratch_folder(spark))
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_feature_tables_are_plain_parquet_and_require_matching_schemas(
    spark, odd_dir, tmp_path
):
    features.features_combined(spark, odd_dir, str(tmp_path))
    for path in get_latest_version_path(spark, tmp_path, "features").glob(
        "*/*.parquet"
    ):
        assert pq.read_schema(path).names == FEATURE_SCHEMA.names
    assert len(FEATURE_SCHEMA) == 111

    def write_mismatched_tables(version_dir: str) -> None:
        train_df.write.parquet(f"{version_dir}/is_test=0")
        test_df.drop("lag_2").write.parquet(f"{version_dir}/is_test=1")

    train_df, test_df = read_feature_tables(spark, f"{tmp_path}/features")
    VersionedOutput(spark, f"{tmp_path}/features").publish(write_mismatched_tables)
    with pytest.raises(SchemaError, match="differ in .*lag_2"):
        read_feature_tables(spark, f"{tmp_path}/features")


def test_labels_in_test_panel_are_used_unless_disabled(spark, odd_dir, tmp_path):
    train, test = brute_force.read_panels(odd_dir)
    labelled_test = test.assign(y_target=0.5, weight=1.0)
    train.to_parquet(tmp_path / "panel_train.parquet")
    labelled_test.to_parquet(tmp_path / "panel_test.parquet")
    without_labels_df = features.features_combined(
        spark, str(tmp_path), test_labels=False
    )
    assert_same_rows(
        without_labels_df, run_sql(features_sql.FEATURES_COMBINED, odd_dir)
    )
    with_labels_df = features.features_combined_as_coded(spark, str(tmp_path))
    _, expected = brute_force.build_feature_tables(train, labelled_test, as_coded=True)
    actual = with_labels_df.where("split = 'test'").selectExpr(
        "id", "lags[0] AS lag_1", "code_mean"
    )
    assert_same_rows(actual, expected[actual.columns])


def test_basic_feature_tables_have_separate_train_and_test_schemas(
    spark, odd_dir, tmp_path
):
    features.features_basic(spark, odd_dir, str(tmp_path))
    train = pq.read_table(
        get_latest_version_path(spark, tmp_path, "basic_train_features")
    )
    test = pq.read_table(
        get_latest_version_path(spark, tmp_path, "basic_test_features")
    )
    assert train.column_names == FEATURE_SCHEMA.names
    assert test.column_names == [*TEST_SCHEMA.names, "group_id"]


def test_feature_list_is_written_as_text(spark, odd_dir, tmp_path):
    maintenance.feature_catalog(spark, odd_dir, str(tmp_path))
    (text_file,) = get_latest_version_path(spark, tmp_path, "feature_list").glob(
        "*.txt"
    )
    assert text_file.read_text().split() == FEATURE_SCHEMA.names


def test_ingest_deduplicates_and_quarantines_rejected_rows(spark, odd_dir, tmp_path):
    ingestion.panel_ingest(spark, odd_dir, str(tmp_path))
    version_dir = get_latest_version_path(spark, tmp_path, "ingested_train")
    valid, quarantined = (
        pd.read_parquet(version_dir / f"quarantine={flag}") for flag in (0, 1)
    )
    assert list(valid) == [*TRAIN_SCHEMA.names, "status"]
    assert not valid.duplicated([*brute_force.KEYS, "ts_index"]).any()
    assert set(quarantined.status) == {"null_key", "bad_target", "bad_weight", "repeat"}


def test_panel_sort_writes_sorted_panel_and_head(spark, odd_dir, tmp_path):
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "100"}):
        positions_df = ingestion.panel_sort(spark, odd_dir, str(tmp_path))
    assert_same_rows(positions_df, run_sql(PANEL_SORT, odd_dir))
    ids = [row.id for row in positions_df.orderBy("position").collect()]
    panel = pd.read_parquet(get_latest_version_path(spark, tmp_path, "sorted_panel"))
    assert list(panel) == TRAIN_SCHEMA.names and list(panel.id) == ids
    assert (
        list(
            pd.read_parquet(
                get_latest_version_path(spark, tmp_path, "sorted_panel_head")
            ).id
        )
        == ids[:5]
    )


def test_panel_upsert_is_idempotent(spark, odd_dir, tmp_path):
    ingestion.panel_upsert(spark, odd_dir, str(tmp_path))
    rerun_df = ingestion.panel_upsert(spark, odd_dir, str(tmp_path))
    assert_same_rows(rerun_df, run_sql(PANEL_UPSERT, odd_dir))
    assert (
        pq.read_table(get_latest_version_path(spark, tmp_path, "panel")).column_names
        == TRAIN_SCHEMA.names
    )
    assert (
        pd.read_parquet(get_latest_version_path(spark, tmp_path, "feed_quarantine"))
        .reason.notna()
        .all()
    )


def test_backfill_is_idempotent_and_matches_full_rebuild(spark, odd_dir, tmp_path):
    expected = run_sql(f"SELECT id, {TRAIN_HISTORY} FROM {MERGED_PANEL}", odd_dir)
    for _ in range(2):
        maintenance.features_backfill_corrections(spark, odd_dir, str(tmp_path))
        assert_same_rows(
            maintenance.get_history_table(spark, str(tmp_path)).read(), expected
        )


def test_incremental_load_resumes_without_rewrite_and_rejects_overlap(
    spark, odd_dir, tmp_path
):
    train_df = read_train(spark, odd_dir)
    table = maintenance.IncrementalFeatureTable(spark, f"{tmp_path}/feature_loads")
    table.append(train_df.where("ts_index <= 210"), 0)
    initial_files = set(table.read().inputFiles())
    resumed_df = maintenance.features_incremental_append(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        resumed_df, run_sql(maintenance_sql.FEATURES_INCREMENTAL_APPEND, odd_dir)
    )
    assert initial_files < set(resumed_df.inputFiles())
    with pytest.raises(ValueError, match="starts at step 240, not after 240"):
        table.append(train_df.where("ts_index = 240"), 3)


def test_rejected_lines_are_quarantined_with_raw_text(spark, odd_dir, tmp_path):
    lines = scoring.submission_ingest(spark, odd_dir, str(tmp_path)).toPandas()
    accepted = pd.read_parquet(
        get_latest_version_path(spark, tmp_path, "accepted_forecasts")
    )
    assert_same_rows(accepted, lines.loc[lines.status == "accepted", list(accepted)])
    rejected = lines[lines.status.isin(["malformed", "bad_number", "unknown_id"])]
    expected = brute_force.read(odd_dir, "submission_lines").merge(
        rejected[["line_id", "status"]]
    )
    assert_same_rows(
        pd.read_parquet(get_latest_version_path(spark, tmp_path, "line_quarantine")),
        expected,
    )
