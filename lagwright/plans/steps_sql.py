"""DuckDB reference queries for the standalone steps that do not need a fitted model."""

from lagwright.plans.common_sql import (
    GROUP_ID,
    COMPLETE_FEATURES,
    KEYS,
    SPLIT,
    STACK,
    STACK_HISTORY,
    TRAIN,
    TRAIN_HISTORY,
    TREND,
    format_each,
)
from lagwright.plans.exploration_sql import SERIES_NO
from lagwright.plans.features_sql import (
    ALL_TIME_MEANS,
    ENCODED_STACK,
    running_means_sql,
)
from lagwright.plans.profiling_sql import N_SERIES, column_profile_sql
from lagwright.plans.ridge_sql import SCALED_INPUT, WITH_STATISTICS
from lagwright.schema import LAGS, MODEL_INPUTS, SERIES_KEYS, WINDOWS

_WITH_HISTORY = (
    f"(SELECT is_test, id, {KEYS}, ts_index, y_target, {STACK_HISTORY} FROM {STACK})"
)


def _test_inputs_sql(value_sql: str) -> str:
    return f"""{WITH_STATISTICS}
    SELECT id, {format_each('inputs[{n}] AS {0}', MODEL_INPUTS)}
    FROM (SELECT id, list({value_sql} ORDER BY position) AS inputs
          FROM cells JOIN statistics USING (position) WHERE is_test = 1 GROUP BY id)"""


PANEL_SCAN = f"SELECT * FROM {TRAIN}"
PANEL_HEAD = f"SELECT * FROM {TRAIN} ORDER BY {KEYS}, ts_index, id LIMIT 5"
FIRST_SERIES = f"""
SELECT DISTINCT {KEYS}, {SERIES_NO}, {GROUP_ID} AS group_id FROM panel_train
QUALIFY series_no <= 10"""
TABLE_PROFILE = f"""
SELECT column_name, position, data_type, n_rows, CAST(count(*) OVER () AS INT) AS n_columns
FROM {column_profile_sql(TRAIN)}"""
NULL_COUNTS = f"SELECT column_name, n_missing FROM {column_profile_sql(TRAIN)}"
KEY_CARDINALITY = format_each(
    "SELECT '{0}' AS key_column, count(DISTINCT {0}) AS n_distinct FROM panel_train",
    SERIES_KEYS,
    " UNION ALL ",
)
SERIES_COUNT = f"SELECT {N_SERIES} AS n_series FROM panel_train"
TIME_RANGE = "SELECT min(ts_index) AS ts_min, max(ts_index) AS ts_max FROM panel_train"

SERIES_KEY = f"SELECT {SPLIT}, id, {GROUP_ID} AS group_id FROM {STACK}"
ORIGIN_FLAG = f"SELECT id, is_test FROM {STACK}"
STACK_TRAIN_TEST = f"SELECT * FROM {STACK}"
LAG_FEATURES = (
    f"SELECT {SPLIT}, id, {format_each('lag_{0}', LAGS)} FROM {_WITH_HISTORY}"
)
ROLLING_MEAN = f"SELECT {SPLIT}, id, {format_each('rolling_mean_{0}', WINDOWS)} FROM {_WITH_HISTORY}"
ROLLING_STD = f"SELECT {SPLIT}, id, {format_each('rolling_std_{0}', WINDOWS)} FROM {_WITH_HISTORY}"
TREND_FEATURES = f"SELECT {SPLIT}, id, {TREND} FROM {STACK}"
TARGET_MEAN_FIT = format_each(
    f"""SELECT '{{0}}' AS key_column, {{0}} AS label, avg(y_target) AS mean FROM {TRAIN}
    WHERE {{0}} IS NOT NULL GROUP BY {{0}}""",
    ["code", "sub_category"],
    " UNION ALL ",
)
GROUP_MEAN_ATTACH = f"SELECT id, {ALL_TIME_MEANS} FROM {TRAIN}"
EXPANDING_MEAN_GLOBAL = (
    f"SELECT {SPLIT}, id, category_mean, code_mean FROM {running_means_sql(STACK)}"
)
LABEL_ENCODE = f"SELECT {SPLIT}, id, code, sub_code, sub_category FROM {ENCODED_STACK}"
TRAIN_TEST_SPLIT = f"SELECT * EXCLUDE (is_test) FROM {_WITH_HISTORY} WHERE is_test = 1"
DROP_HELPER_COLUMNS = (
    f"SELECT * EXCLUDE (is_test) FROM {_WITH_HISTORY} WHERE is_test = 0"
)
DROP_INCOMPLETE = f"""
SELECT * FROM (SELECT *, {TRAIN_HISTORY} FROM {TRAIN}) WHERE COLUMNS(*) IS NOT NULL"""

FEATURE_SINK = f"SELECT * EXCLUDE (is_test) FROM {COMPLETE_FEATURES} WHERE is_test = 0"
FEATURE_MATRIX = (
    f"SELECT id, {', '.join(MODEL_INPUTS)}, y_target, weight FROM ({FEATURE_SINK})"
)
FEATURE_MEDIANS = f"{WITH_STATISTICS} SELECT feature, median FROM statistics"
FEATURE_BOUNDS = (
    f"{WITH_STATISTICS} SELECT feature, min_value, max_value FROM statistics"
)
MEDIAN_IMPUTE = _test_inputs_sql("coalesce(x, median)")
CLIP_FEATURES = _test_inputs_sql(
    "if(x < min_value, min_value, if(x > max_value, max_value, x))"
)
ROBUST_SCALE_APPLY = _test_inputs_sql(SCALED_INPUT)
