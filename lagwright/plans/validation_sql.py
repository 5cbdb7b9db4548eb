"""DuckDB reference queries for the validation jobs that do not fit a model."""

from lagwright.plans.common_sql import (
    KEYS,
    POINT_IN_TIME_MEANS,
    TRAIN,
    TRAIN_HISTORY,
    format_each,
    null_safe_equals,
)
from lagwright.plans.features_sql import (
    ALL_TIME_MEANS,
    out_of_fold_means_sql,
    running_means_sql,
)
from lagwright.schema import HISTORY_COLUMNS, MEAN_COLUMNS

BASELINE_BACKTEST = f"""
WITH train AS (SELECT id, {KEYS}, ts_index, y_target, weight FROM {TRAIN} WHERE y_target NOTNULL),
history AS (SELECT * FROM train JOIN cv_folds ON ts_index <= cutoff_ts),
series AS (
    SELECT fold_id, {KEYS}, list(y_target ORDER BY ts_index DESC, id DESC) AS past
    FROM history GROUP BY ALL),
codes AS (SELECT fold_id, code, avg(y_target) AS code_mean FROM history GROUP BY ALL),
predicted AS (
    SELECT f.fold_id, y_target, weight,
           unnest(['zero', 'last_value', 'recent_mean', 'code_mean']) AS method,
           unnest([0, past[1], list_avg(past[:30]), code_mean]) AS prediction
    FROM cv_folds f
    LEFT JOIN train t ON weight > 0 AND ts_index > cutoff_ts + gap_steps
                     AND ts_index <= cutoff_ts + gap_steps + span_steps
    LEFT JOIN series s ON s.fold_id = f.fold_id AND {null_safe_equals('s', 't')}
    LEFT JOIN codes c ON c.fold_id = f.fold_id AND c.code = t.code)
SELECT fold_id, method, count(y_target) AS n_scored,
       sqrt(sum(weight * pow(y_target - coalesce(prediction, 0), 2)) / sum(weight)) AS weighted_rmse
FROM predicted GROUP BY ALL"""


def _all_features_sql(table_name: str) -> str:
    subqueries_by_method = {
        "series": f"(SELECT *, {TRAIN_HISTORY} FROM {table_name})",
        "all_time": f"(SELECT *, {ALL_TIME_MEANS} FROM {table_name})",
        "as_coded": running_means_sql(table_name),
        "point_in_time": f"(SELECT *, {POINT_IN_TIME_MEANS} FROM {table_name})",
        "out_of_fold": out_of_fold_means_sql(table_name),
    }
    queries = []
    for method, subquery in subqueries_by_method.items():
        columns = HISTORY_COLUMNS if method == "series" else MEAN_COLUMNS
        queries.append(
            f"""SELECT '{method}' AS method, id, unnest({list(columns)}) AS feature,
                unnest([{format_each('{0}', columns)}]) AS x FROM {subquery} WHERE ts_index <= 180"""
        )
    return " UNION ALL ".join(queries)


LEAKAGE_AUDIT = f"""
WITH given AS (SELECT id, {KEYS}, ts_index, y_target, 0 AS is_test FROM {TRAIN}),
raised AS (SELECT * REPLACE (y_target + if(ts_index >= 180, 1, 0) AS y_target) FROM given),
compared AS (
    SELECT method, feature, abs(a.x - b.x) AS change,
           coalesce(change > 1e-9, a.x IS DISTINCT FROM b.x) AS has_changed
    FROM ({_all_features_sql('given')}) a
    JOIN ({_all_features_sql('raised')}) b USING (method, feature, id))
SELECT method, feature, count(*) AS n_checked, count(*) FILTER (has_changed) AS n_changed,
       coalesce(max(change) FILTER (has_changed), 0) AS max_change
FROM compared GROUP BY ALL"""
