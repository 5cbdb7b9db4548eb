"""DuckDB reference queries for the expected output of the feature engineering jobs."""

from lagwright.plans.common_sql import (
    GROUP_ID,
    IS_COMPLETE,
    COMPLETE_FEATURES,
    KEYS,
    LATEST_RELEASES,
    POINT_IN_TIME_MEANS,
    SPLIT,
    STACK,
    STACK_HISTORY,
    TRAIN,
    TRAIN_HISTORY,
    TREND,
    format_each,
    earlier_steps_window,
    history,
    null_safe_equals,
)
from lagwright.schema import LAGS, RAW_FEATURES, TEXT_KEYS, WINDOWS

_PACKED_COLUMNS = f"""{SPLIT}, id, {KEYS}, ts_index, [{', '.join(RAW_FEATURES)}] AS raw_features,
    y_target, weight, group_id, [{format_each('lag_{0}', LAGS)}] AS lags,
    [{format_each('rolling_mean_{0}', WINDOWS)}] AS rolling_means,
    [{format_each('rolling_std_{0}', WINDOWS)}] AS rolling_stds, time, time_sq, category_mean, code_mean"""

ALL_TIME_MEANS = """
    if(sub_category IS NULL, NULL, avg(y_target) OVER (PARTITION BY sub_category)) AS category_mean,
    if(code IS NULL, NULL, avg(y_target) OVER (PARTITION BY code)) AS code_mean"""


def running_means_sql(table: str) -> str:
    """Return SQL that adds expanding target means computed over the whole stacked table."""
    order_by = "ORDER BY group_id, ts_index, is_test, id"
    lag_template = f"if({{0}} IS NULL, NULL, lag(y_target) OVER (PARTITION BY {{0}} {order_by})) AS z{{n}}"
    return f"""(
        SELECT *, avg(z1) OVER ({order_by}) AS category_mean, avg(z2) OVER ({order_by}) AS code_mean
        FROM (SELECT *, {format_each(lag_template, ['sub_category', 'code'])}
              FROM (SELECT *, {GROUP_ID} AS group_id FROM {table})))"""


def out_of_fold_means_sql(table: str) -> str:
    """Return SQL that adds fold assignments and out-of-fold target means to a stacked table."""
    mean_template = """(SELECT avg(o.y_target) FROM folded o
        WHERE o.is_test = 0 AND o.{0} = r.{0} AND o.fold IS DISTINCT FROM r.fold)"""
    return f"""(
        WITH folded AS (
            SELECT *, if(is_test = 0, CAST((ts_index % 5 + 5) % 5 AS INT), NULL) AS fold
            FROM {table})
        SELECT *, {mean_template.format('sub_category')} AS category_mean, {mean_template.format('code')} AS code_mean
        FROM folded r)"""


FEATURES_COMBINED = f"SELECT {_PACKED_COLUMNS} FROM {COMPLETE_FEATURES}"

FEATURES_COMBINED_AS_CODED = f"""
SELECT {_PACKED_COLUMNS}
FROM (SELECT *, {history('group_id', 'ts_index, is_test, id')}, {TREND} FROM {running_means_sql(STACK)})
WHERE is_test = 1 OR ({IS_COMPLETE})"""

_LABELS = format_each(
    "SELECT '{0}' AS key_column, coalesce({0}, 'None') AS label, is_test FROM stack",
    TEXT_KEYS,
    " UNION ALL ",
)
LABEL_VOCABULARY = f"""
WITH stack AS {STACK}
SELECT key_column, label,
       CAST(row_number() OVER (PARTITION BY key_column ORDER BY label) - 1 AS INT) AS label_index,
       count(*) FILTER (is_test = 0) AS n_train, count(*) FILTER (is_test = 1) AS n_test,
       n_train = 0 AS is_unseen
FROM ({_LABELS}) GROUP BY key_column, label"""

_LABEL_ENCODE_TEMPLATE = (
    "CAST(dense_rank() OVER (ORDER BY coalesce({0}, 'None')) - 1 AS INT) AS {0}"
)
ENCODED_STACK = f"""(
    SELECT * REPLACE ({format_each(_LABEL_ENCODE_TEMPLATE, TEXT_KEYS)})
    FROM (SELECT *, {GROUP_ID} AS group_id FROM {STACK}))"""

FEATURES_BASIC = f"""
WITH derived AS (SELECT id, 0 AS is_test, {TRAIN_HISTORY}, {TREND}, {ALL_TIME_MEANS} FROM {TRAIN})
SELECT {_PACKED_COLUMNS} FROM {ENCODED_STACK} LEFT JOIN derived USING (id, is_test)
WHERE is_test = 1 OR ({IS_COMPLETE})"""

FEATURES_LABELLED_TEST = f"""
WITH labelled AS (
    SELECT s.* REPLACE (if(is_test = 1, r.y_target, s.y_target) AS y_target)
    FROM {STACK} s LEFT JOIN {LATEST_RELEASES} r USING (id))
SELECT id, y_target, {STACK_HISTORY}, {POINT_IN_TIME_MEANS} FROM labelled QUALIFY is_test = 1"""

LAG_ROLLING_FEATURES = f"SELECT id, {TRAIN_HISTORY} FROM {TRAIN}"

_ROLLING_STATS_FROM_LIST = format_each(
    """if(list_count(known[:{0}]) = {0}, list_avg(known[:{0}]), NULL) AS rolling_mean_{0},
    if(list_count(known[:{0}]) = {0}, list_stddev_samp(known[:{0}]), NULL) AS rolling_std_{0}""",
    WINDOWS,
)
HORIZON_SAFE_LAGS = f"""
WITH train AS (SELECT id, {KEYS}, ts_index, y_target FROM {TRAIN})
SELECT id, known_ts, {format_each('known[{0}] AS lag_{0}', LAGS)}, {_ROLLING_STATS_FROM_LIST}
FROM (SELECT r.id, max(k.ts_index) AS known_ts,
             list(k.y_target ORDER BY k.ts_index DESC, k.id DESC) AS known
      FROM train r LEFT JOIN train k
        ON {null_safe_equals('r', 'k')} AND k.ts_index <= r.ts_index - greatest(r.horizon, 1)
      GROUP BY r.id)"""

EXPANDING_MEAN_POINT_IN_TIME = f"""
SELECT id, category_count, category_mean, code_count, code_mean FROM (
    SELECT id, {POINT_IN_TIME_MEANS},
           if(sub_category IS NULL, 0, count(y_target) {earlier_steps_window('sub_category')})
               AS category_count,
           if(code IS NULL, 0, count(y_target) {earlier_steps_window('code')}) AS code_count
    FROM {TRAIN})"""

OUT_OF_FOLD_ENCODE = f"""
SELECT {SPLIT}, id, fold, category_mean, code_mean FROM {out_of_fold_means_sql(STACK)}"""

TARGET_MEAN_LOOKUP = f"""
SELECT {SPLIT}, id, coalesce(code_mean, 0) AS code_mean,
       coalesce(category_mean, 0) AS sub_category_mean
FROM (SELECT is_test, id, {ALL_TIME_MEANS} FROM {STACK})"""
