"""Streaming jobs for the change feed of late-arriving rows, updates and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from lagwright.functions.values import count_nulls
from lagwright.operators.changes import (
    CHANGE_ORDER,
    filter_deletes,
    get_invalid_deliveries,
    filter_upserts,
    get_latest_deliveries,
    with_rejection_reason,
)
from lagwright.schema import FEED_SCHEMA, RAW_FEATURES, TRAIN_SCHEMA, fields
from lagwright.session import run_concurrently
from lagwright.sources.keyed_tables import KeyedTable
from lagwright.sources.scratch import materialize
from lagwright.sources.store import VersionedTable
from lagwright.streaming.base import StreamJob

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"

_MICROS_PER_DAY = 86_400_000_000
_PROFILE_METRICS = {
    "n_deliveries": "count(*)",
    "n_upserts": "count_if(kind = 'upsert')",
    "n_deletes": "count_if(kind = 'delete')",
    "n_invalid": "count_if(kind = 'invalid')",
    "n_late": "count_if(is_late)",
    "n_missing_targets": "count_if(kind = 'upsert' AND y_target IS NULL)",
    "n_missing_values": "sum(if(kind = 'upsert', n_missing, 0))",
    "ts_min": "min(if(kind = 'upsert', ts_index, NULL))",
    "ts_max": "max(if(kind = 'upsert', ts_index, NULL))",
}


class PanelUpsertStream(StreamJob):
    """Applies a stream of upserts and deletes to a stored training panel.

    A ledger tracks the latest delivery for each id in the feed, including deletes. A stale change
    that arrives out of order is therefore ignored and cannot restore a deleted row.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        ledger_schema = StructType(
            [FEED_SCHEMA[name] for name in ("id", *CHANGE_ORDER)]
        )
        rejected_schema = StructType(
            FEED_SCHEMA.fields + fields(StringType(), "reason")
        )
        self.panel = KeyedTable(spark, f"{output_dir}/panel", TRAIN_SCHEMA)
        self.ledger = KeyedTable(
            spark, f"{output_dir}/ledger", ledger_schema, found_by=["id"]
        )
        self.quarantine = VersionedTable(
            spark, f"{output_dir}/quarantine", rejected_schema
        )

    def initialise(self, panel_df: DataFrame) -> None:
        """Write the initial panel if it does not already exist."""
        self.panel.create(panel_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        version_expr = f"struct({', '.join(CHANGE_ORDER)})"
        applied_df = self.ledger.read(batch_id, near=batch_df).selectExpr(
            "id", f"{version_expr} AS applied"
        )
        candidates_df = get_latest_deliveries(batch_df).join(applied_df, "id", "left")
        changes_df = materialize(
            candidates_df.filter(f"applied IS NULL OR {version_expr} > applied").drop(
                "applied"
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.panel.merge(
                filter_upserts(changes_df), filter_deletes(changes_df), batch_id
            ),
            lambda: self.ledger.merge(changes_df, number=batch_id),
            lambda: self.quarantine.write(get_invalid_deliveries(batch_df), batch_id),
        )

    def read(self) -> DataFrame:
        """Return the panel with the ``delivery_id`` that last wrote each row, or null if none did."""
        return self.panel.read().join(
            self.ledger.read().drop("changed_at"), "id", "left"
        )


class FeedProfileStream(StreamJob):
    """Maintains daily feed metrics: volume, lateness, invalid deliveries and missing values.

    Metrics are grouped by the UTC date of the change. Duplicate deliveries are dropped however late
    they arrive, so there is no watermark; the deduplication state holds only one id per delivery.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        report_fields = fields(StringType(), "change_day") + fields(
            LongType(), *_PROFILE_METRICS
        )
        self.report = VersionedTable(
            spark, f"{output_dir}/report", StructType(report_fields)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        epoch_micros = "unix_micros(changed_at)"
        epoch_day = f"({epoch_micros} - pmod({epoch_micros}, {_MICROS_PER_DAY})) DIV {_MICROS_PER_DAY}"
        deliveries_df = with_rejection_reason(stream_df).selectExpr(
            "delivery_id",
            f"CAST(date_from_unix_date(CAST({epoch_day} AS INT)) AS STRING) AS change_day",
            "if(reason IS NULL, change_kind, 'invalid') AS kind",
            f"received_at > changed_at + {LATENESS_THRESHOLD} AS is_late",
            f"{count_nulls(RAW_FEATURES)} AS n_missing",
            "y_target",
            "ts_index",
        )
        metrics = (F.expr(expr).alias(name) for name, expr in _PROFILE_METRICS.items())
        return (
            deliveries_df.dropDuplicates(["delivery_id"])
            .groupBy("change_day")
            .agg(*metrics)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.report.write(materialize(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self.report.read()
