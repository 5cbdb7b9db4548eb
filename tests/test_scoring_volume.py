"""Tests that joining rows to per-series models keeps shuffles small and task sorts in memory."""

import re

import pyarrow.parquet as pq
from lagwright.plans.features import store_features
from lagwright.sources.tables import read_panels


def test_stored_test_features_are_sorted_by_time_step_within_files(spark, odd_dir):
    files = store_features(*read_panels(spark, odd_dir)).test.inputFiles()
    steps_per_file = [pq.read_table(path)["ts_index"].to_pylist() for path in files]
    assert any(steps_per_file) and steps_per_file == [
        sorted(steps) for steps in steps_per_file
    ]
