"""DuckDB reference queries for the expected output of the feature maintenance jobs."""

from lagwright.plans.common_sql import (
    COMPLETE_FEATURES,
    KEYS,
    MERGED_PANEL,
    POINT_IN_TIME_MEANS,
    TRAIN,
    TRAIN_HISTORY,
    TREND,
    format_each,
)
from lagwright.plans.profiling_sql import column_profile_sql
from lagwright.schema import HISTORY_COLUMNS

FEATURES_INCREMENTAL_APPEND = f"""
SELECT id, ts_index, if(ts_index <= 210, 0, if(ts_index <= 225, 1, 2)) AS load_no,
       {TRAIN_HISTORY}, {TREND}, {POINT_IN_TIME_MEANS}
FROM {TRAIN}"""

_LAGGED_TARGETS = format_each(
    f"lag(y_target, {{0}}) OVER (PARTITION BY {KEYS} ORDER BY ts_index, id)",
    range(1, 31),
)
FEATURES_BACKFILL_CORRECTIONS = f"""
WITH before AS (SELECT id, [{_LAGGED_TARGETS}] AS past FROM {TRAIN}),
after AS (SELECT id, [{_LAGGED_TARGETS}] AS past, {TRAIN_HISTORY} FROM {MERGED_PANEL})
SELECT id, if(before.past IS NULL, 'insert', if(after.past IS NULL, 'delete', 'update')) AS change,
       {', '.join(HISTORY_COLUMNS)}
FROM before FULL JOIN after USING (id) WHERE before.past IS DISTINCT FROM after.past"""

_TRAIN_COLUMNS, _TEST_COLUMNS = (
    column_profile_sql(
        f"(SELECT * EXCLUDE (is_test) FROM {COMPLETE_FEATURES} WHERE is_test = {is_test})"
    )
    for is_test in (0, 1)
)
FEATURE_CATALOG = f"""
SELECT column_name, a.position, a.data_type,
       CASE WHEN column_name IN ('id', 'group_id') THEN 'id'
            WHEN column_name = 'ts_index' THEN 'order'
            WHEN column_name = 'y_target' THEN 'target'
            WHEN column_name = 'weight' THEN 'weight'
            WHEN column_name LIKE 'feature%' THEN 'raw'
            WHEN column_name LIKE 'lag%' THEN 'lag'
            WHEN column_name LIKE 'rolling%' THEN 'rolling'
            WHEN column_name LIKE 'time%' THEN 'trend'
            WHEN column_name LIKE '%mean' THEN 'mean'
            ELSE 'key' END AS role,
       column_name = 'horizon' OR role IN ('raw', 'lag', 'rolling', 'trend', 'mean') AS is_input,
       a.n_filled AS n_train_filled, b.n_filled AS n_test_filled
FROM {_TRAIN_COLUMNS} a JOIN {_TEST_COLUMNS} b USING (column_name)"""
