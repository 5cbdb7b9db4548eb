"""Tests for per-batch I/O in streaming jobs and target release handling in the online forecast."""

from collections.abc import Callable, Iterator
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from lagwright.operators.history import with_history
from lagwright.plans.steps import feature_sink
from lagwright.schema import FEED_SCHEMA, RELEASE_SCHEMA, TRAIN_SCHEMA
from lagwright.session import BLOCK_ROWS_SETTING
from lagwright.sources.scratch import materialize
from lagwright.sources.tables import read_test, read_train, create_small_dataframe
from lagwright.streaming.features import HistoryFeatureStream
from lagwright.streaming.feed import PanelUpsertStream
from lagwright.streaming.forecasts import OnlineRefitStream, union_rows_and_releases
from tests import brute_force
from tests.odd_tables import HOT_SERIES, START
from tests.support import assert_same_rows, settings

STATE_ROWS = 60_000
TINY_BATCHES = range(2, 27)


@pytest.fixture
def send_tiny_batches(spark, tmp_path, monkeypatch) -> Iterator[Callable]:
    """Yield a batch runner that asserts each batch reads and writes under 10% of STATE_ROWS."""
    read_files = set()
    original_read = DataFrameReader.parquet

    def read_and_track_files(reader: DataFrameReader, *paths: str) -> DataFrame:
        df = original_read(reader, *paths)
        read_files.update(Path(urlparse(file).path) for file in df.inputFiles())
        return df

    def run_batches(job, make_batch: Callable[[int], DataFrame]) -> None:
        for batch_id in TINY_BATCHES:
            read_files.clear()
            existing_files = set(tmp_path.rglob("*.parquet"))
            job.process(make_batch(batch_id), batch_id)
            accessed_files = (
                read_files | set(tmp_path.rglob("*.parquet")) - existing_files
            )
            assert (
                0
                < sum(pq.read_metadata(file).num_rows for file in accessed_files)
                < STATE_ROWS / 10
            )

    monkeypatch.setattr(DataFrameReader, "parquet", read_and_track_files)
    fast_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "2",
    }
    with settings(spark, fast_conf | {BLOCK_ROWS_SETTING: "150"}):
        yield run_batches


def make_observations(ids_df: DataFrame) -> DataFrame:
    """Generate observations across 600 series, deriving the series and time step from each id."""
    return ids_df.selectExpr(
        "string(id) AS id",
        "string(id % 600) AS code",
        "string(NULL) AS sub_code",
        "'X' AS sub_category",
        "1 AS horizon",
        f"id % {STATE_ROWS} DIV 600 AS ts_index",
        "sin(id) AS y_target",
    )


def test_late_observations_are_processed_incrementally(
    spark, tmp_path, send_tiny_batches
):
    def make_late_ids(batch_id: int) -> DataFrame:
        return spark.range(1).selectExpr(f"{STATE_ROWS + 2301 * batch_id}L AS id")

    job = HistoryFeatureStream(spark, str(tmp_path))
    job.process(make_observations(spark.range(STATE_ROWS)), 1)
    send_tiny_batches(job, lambda batch_id: make_observations(make_late_ids(batch_id)))
    ids_df = spark.range(STATE_ROWS).union(
        spark.range(STATE_ROWS + 2 * 2301, 2 * STATE_ROWS, 2301)
    )
    features_df = job.read()
    assert_same_rows(
        features_df,
        with_history(make_observations(ids_df)).select(*features_df.columns),
    )


def test_upserts_and_deletes_are_processed_incrementally(
    spark, tmp_path, send_tiny_batches
):
    def make_feed_records(
        ids_df: DataFrame, delivery_id: int, change_kind: str
    ) -> DataFrame:
        metadata = {
            "delivery_id": delivery_id,
            "changed_at": START,
            "change_kind": change_kind,
        }
        df = make_observations(ids_df).withColumns(
            {name: F.lit(x) for name, x in metadata.items()}
        )
        return df.to(FEED_SCHEMA)

    def make_change_batch(batch_id: int) -> DataFrame:
        return make_feed_records(
            spark.range(batch_id, batch_id + 1),
            batch_id,
            ("delete", "upsert")[batch_id % 2],
        )

    job = PanelUpsertStream(spark, str(tmp_path))
    job.initialise(create_small_dataframe(spark, [], TRAIN_SCHEMA))
    job.process(make_feed_records(spark.range(STATE_ROWS), 1, "upsert"), 1)
    send_tiny_batches(job, make_change_batch)
    counts_by_delivery = dict(job.read().groupBy("delivery_id").count().collect())
    assert counts_by_delivery == {1: STATE_ROWS - 25} | dict.fromkeys(
        TINY_BATCHES[1::2], 1
    )


class OnlineForecastHarness:
    """Run an online forecast on the edge-case tables, one micro-batch at a time."""

    def __init__(self, spark: SparkSession, data_dir: str, folder: str):
        self.job = OnlineRefitStream(spark, folder, refit_after=4)
        self.job.initialise(read_train(spark, data_dir), feature_sink(spark, data_dir))
        self.test = read_test(spark, data_dir)
        self.number = 0

    def send(self, step_filter: str = "false", releases: list[tuple] = ()) -> None:
        """Process one batch of matching test rows and (id, target, publication day) releases."""
        rows = [
            (day, row_id, target, 9.0, START + timedelta(day))
            for row_id, target, day in releases
        ]
        releases_df = create_small_dataframe(self.job.spark, rows, RELEASE_SCHEMA)
        self.number += 1
        self.job.process(
            materialize(
                union_rows_and_releases(self.test.where(step_filter), releases_df)
            ),
            self.number,
        )


def test_online_forecast_matches_sequential_without_usable_releases(
    spark, odd_dir, tmp_path, monkeypatch
):
    harness = OnlineForecastHarness(spark, odd_dir, str(tmp_path))
    unmatched_releases = [(f"unknown {i}", 1.0, 1) for i in range(300)]
    with monkeypatch.context() as patch:
        patch.setattr(harness.job.forecasts, "read_all", None)
        harness.send(releases=unmatched_releases)
        harness.send("ts_index < 200", unmatched_releases)
        harness.send("ts_index >= 200")
    assert harness.job.fits.versions() == [0]
    expected = brute_force.sequential_forecast(*brute_force.read_panels(odd_dir))
    assert_same_rows(
        harness.job.read().select("id", "prediction"), expected[["id", "prediction"]]
    )
    with pytest.raises(ValueError, match="step 241 arrived after step 419"):
        harness.send("ts_index = 241")


def test_late_original_release_does_not_overwrite_revision(spark, odd_dir, tmp_path):
    train, test = brute_force.read_panels(odd_dir)
    earlier_rows = test[test.ts_index <= 300]
    later_rows = test[test.ts_index > 300]
    revised_id, retracted_id = (
        earlier_rows[earlier_rows.code == HOT_SERIES[0]].sort_values("ts_index").id[-2:]
    )

    harness = OnlineForecastHarness(spark, odd_dir, str(tmp_path))
    harness.send("ts_index <= 300", [(retracted_id, 0.2, 1)])
    harness.send(releases=[(revised_id, -0.2, 2), (retracted_id, 0.2, 1)])
    harness.send(
        "ts_index > 300",
        [(revised_id, 0.3, 1), (revised_id, -0.2, 2), (retracted_id, None, 2)],
    )
    assert harness.job.fits.versions() == [0]
    assert harness.job.unlearnt.read().collect() == [(3,)]

    features = brute_force.build_all_features(train, test)
    model = brute_force.Ridge(features[features.is_test == 0].dropna())
    initial_forecast = brute_force.walk(features, model)
    # A retracted target falls back to the row's original prediction.
    latest_targets = {
        revised_id: -0.2,
        retracted_id: initial_forecast.set_index("id").prediction[retracted_id],
    }
    for row_id, target in latest_targets.items():
        features.loc[features.id == row_id, ["is_test", "y_target"]] = 0, target
    updated_forecast = brute_force.walk(features, model)
    expected = pd.concat(
        [initial_forecast.merge(earlier_rows.id), updated_forecast.merge(later_rows.id)]
    )[["id", "prediction"]]
    assert_same_rows(harness.job.read().select("id", "prediction"), expected)
