"""DuckDB reference queries for the expected output of the exploration jobs."""

from lagwright.plans.common_sql import (
    GROUP_ID,
    KEYS,
    TRAIN,
    format_each,
    null_safe_equals,
)
from lagwright.schema import LAGS, RAW_FEATURES

TARGET_HISTOGRAM = f"""
WITH targets AS (SELECT y_target AS y FROM {TRAIN} WHERE y_target IS NOT NULL),
bounds AS (
    SELECT if(min(y) = max(y), 0.5, 0) AS pad, min(y) - pad AS lo, max(y) + pad AS hi
    FROM targets HAVING count(*) > 0),
counts AS (
    SELECT least(floor(100 * (y - lo) / (hi - lo)), 99) AS bin, count(*) AS n
    FROM (SELECT y, (SELECT lo FROM bounds) AS lo, (SELECT hi FROM bounds) AS hi FROM targets)
    GROUP BY 1)
SELECT CAST(bin AS INT) AS bin, lo + bin * (hi - lo) / 100 AS lower_edge,
       if(bin = 99, hi, lo + (bin + 1) * (hi - lo) / 100) AS upper_edge, coalesce(n, 0) AS n_rows
FROM (SELECT lo, hi, unnest(range(100)) AS bin FROM bounds) LEFT JOIN counts USING (bin)"""

FIRST_ENTITY_SLICE = f"""
SELECT id, {KEYS}, ts_index, y_target FROM {TRAIN}
WHERE code IS NOT NULL AND sub_code IS NOT NULL
QUALIFY rank() OVER (ORDER BY code, sub_code) = 1"""

SERIES_NO = f"CAST(dense_rank() OVER (ORDER BY {KEYS}) AS INT) AS series_no"

SERIES_EXTRACT = f"""
SELECT id, {SERIES_NO}, {GROUP_ID} AS group_id, ts_index, y_target FROM {TRAIN}
QUALIFY series_no <= 10"""

SERIES_TREND_NOISE = f"""
WITH lines AS (
    SELECT {KEYS}, count(y_target) AS n_targets, avg(y_target) AS target_mean,
           stddev_samp(y_target) AS target_std, regr_avgx(y_target, ts_index) AS middle,
           if(count(DISTINCT ts_index) FILTER (y_target IS NOT NULL) > 1,
              regr_slope(y_target, ts_index), NULL) AS slope
    FROM {TRAIN} GROUP BY {KEYS})
SELECT l.* EXCLUDE (middle),
       if(n_targets > 2, sqrt((
           SELECT sum(pow(y_target - target_mean - slope * (ts_index - middle), 2))
           FROM {TRAIN} t WHERE {null_safe_equals('t', 'l')}) / (n_targets - 2)), NULL) AS residual_std
FROM lines l"""

_LAGGED_TARGETS = format_each("lag(y_target, {0}) OVER series", LAGS)
SERIES_AUTOCORRELATION = f"""
WITH lagged AS (
    SELECT {KEYS}, y_target AS y, [{_LAGGED_TARGETS}] AS earlier FROM {TRAIN}
    WINDOW series AS (PARTITION BY {KEYS} ORDER BY ts_index, id)),
pairs AS (SELECT *, unnest({list(LAGS)}) AS lag_rows, unnest(earlier) AS x FROM lagged)
SELECT {KEYS}, lag_rows, count(x + y) AS n_pairs,
       if(n_pairs > 2 AND count(DISTINCT x) FILTER (y IS NOT NULL) > 1
          AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1, corr(x, y), NULL) AS autocorrelation
FROM pairs GROUP BY {KEYS}, lag_rows"""

FEATURE_TARGET_CORRELATION = f"""
WITH cells AS (
    SELECT horizon, y_target AS y, weight AS w, unnest({list(RAW_FEATURES)}) AS feature,
           unnest([{', '.join(RAW_FEATURES)}]) AS x
    FROM {TRAIN}),
used AS (
    SELECT *, x - sum(w * x) OVER cell / sum(w) OVER cell AS dx,
              y - sum(w * y) OVER cell / sum(w) OVER cell AS dy
    FROM cells WHERE x IS NOT NULL AND y IS NOT NULL AND w > 0
    WINDOW cell AS (PARTITION BY horizon, feature))
SELECT horizon, feature, count(x) AS n_rows,
       if(min(x) < max(x) AND min(y) < max(y),
          sum(w * dx * dy) / sqrt(sum(w * dx * dx) * sum(w * dy * dy)), NULL) AS correlation
FROM (SELECT DISTINCT horizon, feature FROM cells) LEFT JOIN used USING (horizon, feature)
GROUP BY horizon, feature"""
