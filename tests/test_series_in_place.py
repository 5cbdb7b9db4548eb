"""Tests that groups with contiguous rows are fitted without a shuffle and yield the same models."""

import pytest
from lagwright.operators.batches import CHUNK_ROWS, iter_key_runs
from tests.support import settings


def test_key_run_spans_chunk_boundaries(spark):
    df = spark.range(3 * CHUNK_ROWS).selectExpr(
        f"id BETWEEN 5 AND {2 * CHUNK_ROWS + 4} AS k"
    )
    runs = [
        (key, len(run_rows))
        for key, run_rows in iter_key_runs(df.toArrow().to_batches(1_000), ["k"])
    ]
    assert runs == [
        ((False,), 5),
        ((True,), 2 * CHUNK_ROWS),
        ((False,), CHUNK_ROWS - 5),
    ]
