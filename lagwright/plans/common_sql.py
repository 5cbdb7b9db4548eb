"""Shared SQL fragments for the ``*_sql`` modules.

Those modules define each job's expected output as a DuckDB reference query over views named after
the raw tables. The queries favour simplicity over scalability. Tests compare job output against
them; the jobs themselves never run them.
"""

from collections.abc import Iterable

from lagwright.schema import (
    FEATURE_SCHEMA,
    LABEL_COLUMNS,
    LAGS,
    RAW_FEATURES,
    SERIES_KEYS,
    WINDOWS,
)


def format_each(template: str, items: Iterable, separator: str = ", ") -> str:
    """Format the template per item (``{0}``) and 1-based index (``{n}``), and join the results."""
    return separator.join(
        template.format(item, n=n) for n, item in enumerate(items, start=1)
    )


def clean_table_sql(table: str, columns: Iterable[str]) -> str:
    """Build a subquery that replaces NaN and infinity with null in ``columns``."""
    replacements = format_each("if(isfinite({0}), {0}, NULL) AS {0}", columns)
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def null_safe_equals(left: str, right: str, keys: Iterable[str] = SERIES_KEYS) -> str:
    """Build a null-safe join condition on ``keys``."""
    return format_each(
        f"{left}.{{0}} IS NOT DISTINCT FROM {right}.{{0}}", keys, " AND "
    )


def history(partition_by: str, order_by: str) -> str:
    """Build the window expressions for the lag and rolling features."""
    window = f"PARTITION BY {partition_by} ORDER BY {order_by}"
    columns = [f"lag(y_target, {k}) OVER ({window}) AS lag_{k}" for k in LAGS]
    for n in WINDOWS:
        frame = f"OVER ({window} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
        for name, function in ("mean", "avg"), ("std", "stddev_samp"):
            value = (
                f"if(count(y_target) {frame} = {n}, {function}(y_target) {frame}, NULL)"
            )
            columns.append(f"{value} AS rolling_{name}_{n}")
    return ", ".join(columns)


def earlier_steps_window(key: str) -> str:
    """Build an OVER clause covering rows with the same key at strictly earlier time steps."""
    frame = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"OVER (PARTITION BY {key} ORDER BY ts_index {frame})"


KEYS = ", ".join(SERIES_KEYS)
GROUP_ID = format_each(
    "coalesce(CAST({0} AS VARCHAR), 'None')", SERIES_KEYS, " || '_' || "
)
SPLIT = "if(is_test = 1, 'test', 'train') AS split"
TREND = "ts_index AS time, ts_index * ts_index AS time_sq"
TRAIN_HISTORY = history(KEYS, "ts_index, id")
STACK_HISTORY = history(KEYS, "ts_index, is_test, id")
POINT_IN_TIME_MEANS = f"""
    if(sub_category IS NULL, NULL, avg(y_target) {earlier_steps_window('sub_category')}) AS category_mean,
    if(code IS NULL, NULL, avg(y_target) {earlier_steps_window('code')}) AS code_mean"""
IS_COMPLETE = format_each("{0} IS NOT NULL", FEATURE_SCHEMA.names, " AND ")

TRAIN = clean_table_sql("panel_train", RAW_FEATURES + LABEL_COLUMNS)
TEST = clean_table_sql("panel_test", RAW_FEATURES)
FEED = clean_table_sql("panel_feed", RAW_FEATURES + LABEL_COLUMNS)
STACK = f"""(SELECT *, 0 AS is_test FROM {TRAIN}
    UNION ALL BY NAME SELECT *, 1 AS is_test FROM {TEST})"""
COMPLETE_FEATURES = f"""(
    SELECT * FROM (
        SELECT *, {GROUP_ID} AS group_id, {STACK_HISTORY}, {TREND}, {POINT_IN_TIME_MEANS}
        FROM {STACK})
    WHERE is_test = 1 OR ({IS_COMPLETE}))"""
LATEST_RELEASES = f"""(
    SELECT * FROM {clean_table_sql('target_releases', LABEL_COLUMNS)}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY released_at DESC, release_id DESC) = 1)"""
IS_VALID_DELIVERY = """coalesce(id IS NOT NULL AND (change_kind = 'delete' OR (
    change_kind = 'upsert' AND horizon IS NOT NULL AND ts_index IS NOT NULL
    AND (weight IS NULL OR weight >= 0))), false)"""
MERGED_PANEL = f"""(
    WITH winners AS (
        SELECT * FROM {FEED} WHERE {IS_VALID_DELIVERY}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, delivery_id DESC) = 1)
    SELECT * FROM {TRAIN} WHERE id NOT IN (SELECT id FROM winners)
    UNION ALL BY NAME SELECT * FROM winners WHERE change_kind = 'upsert')"""
