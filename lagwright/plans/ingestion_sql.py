"""DuckDB reference queries for the expected output of the ingestion jobs."""

from lagwright.plans.common_sql import KEYS, MERGED_PANEL, SPLIT, STACK, format_each
from lagwright.schema import RAW_FEATURES

PANEL_INGEST = f"""
WITH checked AS (
    SELECT *, CASE WHEN code IS NULL OR sub_code IS NULL OR sub_category IS NULL THEN 'null_key'
                   WHEN is_test = 0 AND y_target IS NULL THEN 'bad_target'
                   WHEN is_test = 0 AND (weight IS NULL OR weight < 0) THEN 'bad_weight'
              END AS fault
    FROM {STACK})
SELECT {SPLIT}, id,
       coalesce(fault, if(id = min(id) OVER (PARTITION BY is_test, fault, {KEYS}, ts_index),
                          'ok', 'repeat')) AS status,
       {format_each('CAST({0} IS NULL AS INT)', RAW_FEATURES, ' + ')} AS n_missing_features
FROM checked"""

PANEL_SORT = f"""
SELECT id, {KEYS}, ts_index, row_number() OVER (ORDER BY {KEYS}, ts_index, id) AS position,
       row_number() OVER (PARTITION BY {KEYS} ORDER BY ts_index, id) AS series_position
FROM panel_train"""

PANEL_UPSERT = f"""
SELECT id, {KEYS}, ts_index, [{', '.join(RAW_FEATURES)}] AS raw_features, y_target, weight
FROM {MERGED_PANEL}"""
