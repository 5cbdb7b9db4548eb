"""Apply a change data capture (CDC) feed of late-arriving rows, updates and deletes to a panel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagwright.functions.history import build_history_expressions
from lagwright.operators.history import with_past_targets
from lagwright.operators.ordering import get_last_rows
from lagwright.operators.skew import Lookup
from lagwright.schema import HISTORY_ROWS, SERIES_KEYS
from lagwright.session import run_concurrently

# Versions of an id are ordered by source event time, never by arrival time.
CHANGE_ORDER = ("changed_at", "delivery_id")

_REJECTION_REASON_SQL = """CASE WHEN id IS NULL THEN 'null_id'
                     WHEN change_kind = 'delete' THEN NULL
                     WHEN change_kind IS DISTINCT FROM 'upsert' THEN 'unknown_kind'
                     WHEN horizon IS NULL THEN 'null_horizon'
                     WHEN ts_index IS NULL THEN 'null_step'
                     WHEN weight < 0 THEN 'negative_weight' END"""


def with_rejection_reason(feed_df: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the validation failure, or null for a valid delivery."""
    return feed_df.selectExpr("*", f"{_REJECTION_REASON_SQL} AS reason")


def get_invalid_deliveries(feed_df: DataFrame) -> DataFrame:
    """Return the deliveries that fail validation, each with its rejection ``reason``."""
    return with_rejection_reason(feed_df).filter("reason IS NOT NULL")


def get_latest_deliveries(feed_df: DataFrame) -> DataFrame:
    """Return the latest valid delivery for each id."""
    return get_last_rows(
        feed_df.filter(f"{_REJECTION_REASON_SQL} IS NULL"), ["id"], CHANGE_ORDER
    )


def filter_upserts(latest_df: DataFrame) -> DataFrame:
    """Filter the latest deliveries to upserts."""
    return latest_df.filter("change_kind = 'upsert'")


def filter_deletes(latest_df: DataFrame) -> DataFrame:
    """Filter the latest deliveries to deletes."""
    return latest_df.filter("change_kind = 'delete'")


def apply_changes(panel: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Merge the latest deliveries into the panel. This operation is idempotent."""
    unchanged_df = panel.join(latest_df.select("id"), "id", "left_anti")
    return unchanged_df.unionByName(
        filter_upserts(latest_df).selectExpr(*panel.columns)
    )


def compute_history_changes(panel: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return the history features that the latest deliveries ``insert``, ``update`` or ``delete``.

    Only series that lose or gain a row are sorted. Within them, a row is stale if and only if its
    past targets differ, which also covers rows following one that moved to another series.
    """
    old_keys_df = panel.join(latest_df.select("id"), "id", "left_semi").select(
        *SERIES_KEYS
    )
    affected_series = Lookup.of(
        old_keys_df.union(filter_upserts(latest_df).select(*SERIES_KEYS)).distinct()
    )
    affected_df = affected_series.attach(panel, SERIES_KEYS, "left_semi")

    def get_padded_history(df: DataFrame, alias: str) -> DataFrame:
        padding = f"array_repeat(double('NaN'), {HISTORY_ROWS} - size(past))"
        return with_past_targets(df).selectExpr(
            "id", f"concat(past, {padding}) AS {alias}"
        )

    old_df, new_df = run_concurrently(
        panel.sparkSession,
        lambda: get_padded_history(affected_df, "old"),
        lambda: get_padded_history(apply_changes(affected_df, latest_df), "new"),
    )
    stale_df = old_df.join(new_df, "id", "full").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    change_sql = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    return stale_df.selectExpr(
        "id", f"{change_sql} AS change", *build_history_expressions("new")
    )
