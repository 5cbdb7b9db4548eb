"""Ingestion jobs that validate, sort and upsert the raw panels."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lagwright.functions.keys import split_name
from lagwright.functions.values import count_nulls
from lagwright.operators.bundling import bundle
from lagwright.operators.changes import (
    apply_changes,
    get_invalid_deliveries,
    get_latest_deliveries,
)
from lagwright.operators.ordering import nulls_last
from lagwright.operators.skew import Lookup
from lagwright.operators.stacking import stack_panels
from lagwright.schema import RAW_FEATURES, SERIES_KEYS, TEXT_KEYS, TRAIN_SCHEMA
from lagwright.session import run_concurrently
from lagwright.sources.scratch import resolve_output_folder, materialize
from lagwright.sources.store import VersionedTable, overwrite_table
from lagwright.sources.tables import read_feed, read_panels, read_train

PANEL_ORDER = (*SERIES_KEYS, "ts_index", "id")
HEAD_ROWS = 5

logger = logging.getLogger(__name__)


def with_ingest_status(panel: DataFrame) -> DataFrame:
    """Add a ``status`` column with ``ok`` or the first validation check that the row fails.

    Among otherwise valid duplicates of a series and time step, the smallest id is marked ``ok``.
    Only duplicate keys are joined back, so the wide rows are not shuffled if duplicates are rare.
    """
    error_cases = (
        f"WHEN {' OR '.join(f'{key} IS NULL' for key in TEXT_KEYS)} THEN 'null_key'"
    )
    if "y_target" in panel.columns:
        error_cases += """ WHEN y_target IS NULL THEN 'bad_target'
                      WHEN weight IS NULL OR weight < 0 THEN 'bad_weight'"""
    dedup_keys = [*SERIES_KEYS, "ts_index"]
    duplicates = (
        panel.where(f"CASE {error_cases} END IS NULL")
        .groupBy(*dedup_keys)
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n_rows"))
        .where("n_rows > 1")
        .drop("n_rows")
    )
    status = (
        f"CASE {error_cases} WHEN id != first_id THEN 'repeat' ELSE 'ok' END AS status"
    )
    return (
        Lookup.of(duplicates)
        .attach(panel, dedup_keys)
        .selectExpr("* EXCEPT (first_id)", status)
    )


def panel_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and write both raw panels, quarantining invalid and duplicate rows.

    Each table is written in one pass, to the partitions ``quarantine=0`` and ``quarantine=1``. The
    result lists every row with its status and missing feature count.
    """
    folder = resolve_output_folder(spark, output_dir)

    def ingest(panel: DataFrame, table_name: str) -> DataFrame:
        df = with_ingest_status(panel).selectExpr(
            "*", "int(status != 'ok') AS quarantine"
        )
        stored_df = overwrite_table(
            df, f"{folder}/{table_name}", partition_by=["quarantine"]
        )
        n_missing = F.expr(count_nulls(RAW_FEATURES)).alias("n_missing_features")
        return stored_df.select("id", "status", n_missing)

    train, test = read_panels(spark, data_dir)
    ingested = run_concurrently(
        spark,
        lambda: ingest(train, "ingested_train"),
        lambda: ingest(test, "ingested_test"),
    )
    return stack_panels(*ingested).select(
        split_name(), "id", "status", "n_missing_features"
    )


def get_first_rows(panel: DataFrame, n_rows: int = HEAD_ROWS) -> DataFrame:
    """Return the first ``n_rows`` rows of a panel, ordered by series and time."""
    return panel.orderBy(*nulls_last(PANEL_ORDER)).limit(n_rows)


def _compute_file_offsets(df: DataFrame) -> Lookup:
    """Compute each file's row offset in a sorted panel: the row count of all preceding files."""
    file_counts = (
        df.groupBy("file_name").count().join(df.where("row_index = 0"), "file_name")
    )
    # This unpartitioned window only processes one row per file.
    rows_before = F.sum("count").over(Window.orderBy(*nulls_last(PANEL_ORDER))) - F.col(
        "count"
    )
    return Lookup.of(file_counts.select("file_name", rows_before.alias("rows_before")))


def panel_sort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training panel sorted by series and time, along with a preview of its first rows.

    The result gives each row's position in the table and within its series. Both are derived from
    file offsets and row indices, so the panel is sorted only once.
    """
    folder = resolve_output_folder(spark, output_dir)
    sorted_df = read_train(spark, data_dir).orderBy(*nulls_last(PANEL_ORDER))
    stored_df = overwrite_table(sorted_df, f"{folder}/sorted_panel")
    indexed_df = stored_df.select(
        *PANEL_ORDER, "_metadata.file_name", "_metadata.row_index"
    )
    offsets = _compute_file_offsets(indexed_df)

    head_files = [
        row.file_name
        for row in offsets.table.where(f"rows_before < {HEAD_ROWS}").collect()
    ]
    head_df = get_first_rows(
        stored_df.where(F.col("_metadata.file_name").isin(head_files))
    )
    head_df = overwrite_table(head_df, f"{folder}/sorted_panel_head")
    if logger.isEnabledFor(logging.INFO):
        logger.info("the sorted panel begins with\n%s", head_df.toPandas())

    positions = offsets.attach(indexed_df, ["file_name"]).selectExpr(
        "id", *SERIES_KEYS, "ts_index", "rows_before + row_index + 1 AS position"
    )
    series_starts = Lookup.of(
        positions.groupBy(*SERIES_KEYS).agg(F.min("position").alias("start"))
    )
    return series_starts.attach(positions, SERIES_KEYS).selectExpr(
        "* EXCEPT (start)", "position - start + 1 AS series_position"
    )


def panel_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into a copy of the training panel and quarantine invalid deliveries.

    The latest valid delivery for each id updates, inserts or deletes its row. The previous table
    version stays current until the merge completes, and the merge is idempotent.
    """
    folder = resolve_output_folder(spark, output_dir)
    panel = VersionedTable(spark, f"{folder}/panel", TRAIN_SCHEMA)
    feed = read_feed(spark, data_dir)
    latest_changes, *_ = run_concurrently(
        spark,
        lambda: materialize(get_latest_deliveries(feed)),
        lambda: panel.write(read_train(spark, data_dir), number=0),
        lambda: overwrite_table(
            get_invalid_deliveries(feed), f"{folder}/feed_quarantine"
        ),
    )
    return bundle(panel.write(apply_changes(panel.read(), latest_changes)))
