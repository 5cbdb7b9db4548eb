"""DuckDB reference queries for the scoring jobs."""

from lagwright.plans.common_sql import KEYS, LATEST_RELEASES, TRAIN, format_each

_DIMENSIONS = ["horizon", "code", "sub_category", "ts_index"]

SQUARED_ERROR = "sum(weight * pow(y_target - prediction, 2))"
RMSE = f"sqrt({SQUARED_ERROR} / sum(weight))"

# ``lines`` has each line's status; ``scored`` joins the accepted forecasts to the ground truth.
WITH_SCORED = f"""
WITH bare AS (
    SELECT line_id, submission_id,
           if(starts_with(line_text, chr(65279)), line_text[2:], line_text) AS unmarked,
           if(ends_with(unmarked, chr(13)), unmarked[:-2], unmarked) AS line
    FROM submission_lines),
split AS (
    SELECT *, [if(length(f) > 1 AND f[1] = '"' AND f[-1] = '"', f[2:-2], f)
               FOR f IN [trim(p, ' ') FOR p IN string_split(line, ',')]] AS fields,
           try_cast(fields[2] AS DOUBLE) AS number
    FROM bare),
checked AS (
    SELECT *, CASE WHEN line IS NULL OR trim(line, ' ') = '' THEN 'blank'
                   WHEN len(fields) != 2 THEN 'malformed'
                   WHEN lower(fields[1]) = 'id' AND lower(fields[2]) = 'prediction'
                        AND strlen(fields[1] || fields[2]) = 12 THEN 'header'
                   WHEN NOT regexp_full_match(
                            fields[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                        OR NOT coalesce(isfinite(number), false) THEN 'bad_number'
                   WHEN fields[1] NOT IN (SELECT id FROM panel_test) THEN 'unknown_id'
              END AS fault
    FROM split),
lines AS (
    SELECT line_id, submission_id,
           coalesce(fault, if(line_id = max(line_id) OVER (
               PARTITION BY submission_id, fault, fields[1]), 'accepted', 'superseded')) AS status,
           if(fault IS NULL OR fault = 'unknown_id', fields[1], NULL) AS id,
           if(fault IS NULL OR fault = 'unknown_id', number, NULL) AS prediction
    FROM checked),
truths AS (
    SELECT id, {KEYS}, ts_index, r.y_target, r.weight
    FROM panel_test JOIN {LATEST_RELEASES} r USING (id) WHERE r.y_target NOTNULL AND r.weight > 0),
scored AS (SELECT * FROM lines JOIN truths USING (id) WHERE status = 'accepted')"""

SUBMISSION_INGEST = f"{WITH_SCORED} SELECT * FROM lines"

SUBMISSION_CHECK = f"""{WITH_SCORED},
bounded AS (
    SELECT submission_id, (SELECT min(y_target) FROM {TRAIN}) AS target_min,
           (SELECT max(y_target) FROM {TRAIN}) AS target_max,
           (SELECT count(*) FROM panel_test) AS n_test
    FROM submissions)
SELECT submission_id, count(*) FILTER (status = 'accepted') AS n_accepted,
       count(*) FILTER (status = 'superseded') AS n_superseded,
       count(*) FILTER (status IN ('malformed', 'bad_number', 'unknown_id')) AS n_rejected,
       n_test - n_accepted AS n_missing,
       count(*) FILTER (status = 'accepted' AND prediction NOT BETWEEN target_min AND target_max)
           AS n_out_of_range,
       target_min, target_max,
       min(prediction) FILTER (status = 'accepted') AS prediction_min,
       max(prediction) FILTER (status = 'accepted') AS prediction_max,
       n_superseded = 0 AND n_rejected = 0 AND n_missing = 0 AND n_out_of_range = 0 AS is_valid
FROM bounded LEFT JOIN lines USING (submission_id)
GROUP BY submission_id, target_min, target_max, n_test"""

WEIGHTED_RMSE = f"""{WITH_SCORED},
scores AS (
    SELECT submission_id, count(id) AS n_scored,
           (SELECT count(*) FROM truths) - count(id) AS n_unanswered,
           coalesce(sum(weight), 0) AS weight_sum,
           sqrt(sum(weight * pow(y_target - prediction, 2) ORDER BY id) / sum(weight ORDER BY id))
               AS weighted_rmse
    FROM submissions LEFT JOIN scored USING (submission_id) GROUP BY submission_id)
SELECT *, if(n_scored > 0 AND n_unanswered = 0, CAST(rank() OVER (
    PARTITION BY n_unanswered ORDER BY weighted_rmse) AS INT), NULL) AS place
FROM scores"""

WEIGHTED_RMSE_BY_GROUP = f"""{WITH_SCORED}
SELECT submission_id, dimension, member, count(*) AS n_scored, sum(weight) AS weight_sum,
       {RMSE} AS weighted_rmse, sum(weight * (prediction - y_target)) / sum(weight) AS bias
FROM (SELECT *, unnest({_DIMENSIONS}) AS dimension,
             unnest([{format_each('CAST({0} AS VARCHAR)', _DIMENSIONS)}]) AS member FROM scored)
GROUP BY submission_id, dimension, member"""

WORST_SERIES_BY_ERROR = f"""{WITH_SCORED},
series AS (
    SELECT submission_id, {KEYS}, count(*) AS n_scored, {SQUARED_ERROR} AS squared_error
    FROM scored GROUP BY ALL)
SELECT submission_id, CAST(row_number() OVER (
           PARTITION BY submission_id ORDER BY squared_error DESC, {KEYS}) AS INT) AS place,
       {KEYS}, n_scored, squared_error,
       squared_error / nullif(sum(squared_error) OVER (PARTITION BY submission_id), 0)
           AS error_share
FROM series QUALIFY place <= 20"""
