"""DuckDB reference queries for the expected output of the profiling jobs."""

from lagwright.plans.common_sql import (
    GROUP_ID,
    KEYS,
    POINT_IN_TIME_MEANS,
    STACK,
    STACK_HISTORY,
    TEST,
    TRAIN,
    TRAIN_HISTORY,
    format_each,
)
from lagwright.schema import (
    HISTORY_COLUMNS,
    MEAN_COLUMNS,
    RAW_FEATURES,
    SERIES_KEYS,
    TEXT_KEYS,
)


def column_profile_sql(table: str) -> str:
    """Return SQL for each column's name, position, type and null count, along with ``n_rows``."""
    return f"""(
        WITH source AS {table},
        kinds AS (
            SELECT column_name, CAST(row_number() OVER () AS INT) AS position,
                   CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                        ELSE lower(column_type) END AS data_type
            FROM (DESCRIBE SELECT * FROM {table})),
        filled AS (
            UNPIVOT (SELECT count(COLUMNS(*)) FROM source) ON COLUMNS(*)
            INTO NAME column_name VALUE n_filled)
        SELECT *, (SELECT count(*) FROM source) AS n_rows,
               (SELECT count(*) FROM source) - n_filled AS n_missing
        FROM kinds JOIN filled USING (column_name))"""


def _any_null_sql(columns: tuple[str, ...]) -> str:
    return format_each("{0} IS NULL", columns, " OR ")


N_SERIES = f"count(DISTINCT ({KEYS})) FILTER (NOT ({_any_null_sql(SERIES_KEYS)}))"


def _table_profile_sql(table_name: str, table_sql: str) -> str:
    case_template = (
        f"WHEN '{{0}}' THEN (SELECT count(DISTINCT {{0}}) FROM {table_name})"
    )
    distinct_count_cases = format_each(case_template, SERIES_KEYS, " ")
    return f"""
        SELECT '{table_name}' AS table_name, column_name, position, data_type, n_missing,
               CASE column_name {distinct_count_cases} END AS n_distinct, n_rows,
               (SELECT min(ts_index) FROM {table_name}) AS ts_min,
               (SELECT max(ts_index) FROM {table_name}) AS ts_max,
               (SELECT {N_SERIES} FROM {table_name}) AS n_series
        FROM {column_profile_sql(table_sql)}"""


PANEL_PROFILE = f"{_table_profile_sql('panel_train', TRAIN)} UNION ALL {_table_profile_sql('panel_test', TEST)}"

TOP_NULL_COLUMNS = f"""
SELECT column_name, CAST(row_number() OVER (ORDER BY n_missing DESC, column_name) AS INT) AS place,
       n_missing, n_missing / nullif(n_rows, 0) AS missing_share
FROM {column_profile_sql(f'(SELECT * EXCLUDE (is_test), {STACK_HISTORY} FROM {STACK})')}
QUALIFY place <= 10"""

SERIES_COVERAGE = f"""
WITH steps AS (
    SELECT *, ts_index - lag(ts_index) OVER (PARTITION BY {KEYS} ORDER BY ts_index) - 1 AS gap
    FROM {STACK}),
series AS (
    SELECT {KEYS}, {GROUP_ID} AS group_id,
           count(*) FILTER (is_test = 0) AS n_train, count(*) FILTER (is_test = 1) AS n_test,
           min(ts_index) AS first_ts, max(ts_index) AS last_ts,
           count(*) - count(DISTINCT ts_index) AS n_repeats,
           last_ts - first_ts + 1 - count(DISTINCT ts_index) AS n_absent_steps,
           greatest(max(gap), 0) AS longest_gap
    FROM steps GROUP BY {KEYS})
SELECT *, if(n_train = 0, 'cold_start', if(n_test = 0, 'ended', 'continuing')) AS status,
       count(*) OVER (PARTITION BY group_id) > 1 AS is_ambiguous
FROM series"""

INCOMPLETE_ROW_REPORT = f"""
WITH features AS (
    SELECT *, {TRAIN_HISTORY}, {POINT_IN_TIME_MEANS},
           row_number() OVER (PARTITION BY {KEYS} ORDER BY ts_index, id) AS place
    FROM {TRAIN})
SELECT horizon,
       CASE WHEN {_any_null_sql(TEXT_KEYS)} THEN 'null_key'
            WHEN place <= 30 THEN 'warm_up'
            WHEN y_target IS NULL OR weight IS NULL THEN 'null_label'
            WHEN {_any_null_sql(HISTORY_COLUMNS + MEAN_COLUMNS)} THEN 'null_history'
            WHEN {_any_null_sql(RAW_FEATURES)} THEN 'null_feature'
            ELSE 'kept' END AS reason,
       count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY horizon) AS row_share,
       coalesce(sum(weight) FILTER (weight > 0), 0) AS weight_sum
FROM features GROUP BY 1, 2"""
