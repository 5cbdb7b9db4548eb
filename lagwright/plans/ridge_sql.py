"""DuckDB reference queries for the ridge model's preprocessing jobs."""

from lagwright.plans.common_sql import COMPLETE_FEATURES, SPLIT, format_each
from lagwright.schema import MODEL_INPUTS

# ``cells`` has one row per (feature row, model input) pair; ``statistics`` has one row per input.
WITH_STATISTICS = f"""
WITH cells AS (
    SELECT is_test, id, y_target, weight, unnest(range({len(MODEL_INPUTS)})) AS position,
           unnest([{format_each('CAST({0} AS DOUBLE)', MODEL_INPUTS)}]) AS x
    FROM {COMPLETE_FEATURES}),
inputs AS (
    SELECT unnest(range({len(MODEL_INPUTS)})) AS position, unnest({list(MODEL_INPUTS)}) AS feature),
statistics AS (
    SELECT position, feature, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
           quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value,
           if(q3 = q1, 1, q3 - q1) AS scale
    FROM inputs LEFT JOIN (SELECT * FROM cells WHERE is_test = 0) USING (position)
    GROUP BY position, feature)"""

SCALED_INPUT = (
    "(least(greatest(coalesce(x, median), min_value), max_value) - median) / scale"
)

ROBUST_SCALE_FIT = f"{WITH_STATISTICS} SELECT * EXCLUDE (position) FROM statistics"

DESIGN_MATRIX = f"""{WITH_STATISTICS}
SELECT {SPLIT}, id, y_target, weight, list({SCALED_INPUT} ORDER BY position) AS inputs
FROM cells JOIN statistics USING (position) GROUP BY ALL"""

FEATURE_CLIP_REPORT = f"""{WITH_STATISTICS}
SELECT feature, min_value AS train_min, max_value AS train_max,
       min(x) AS test_min, max(x) AS test_max, count(id) - count(x) AS n_imputed,
       count(*) FILTER (x < min_value) AS n_below, count(*) FILTER (x > max_value) AS n_above,
       (n_imputed + n_below + n_above) / nullif(count(id), 0) AS altered_share
FROM statistics LEFT JOIN (SELECT * FROM cells WHERE is_test = 1) USING (position)
GROUP BY feature, min_value, max_value"""
