"""Reference SQL for the ingestion queries."""

from cartcast.plans.shared_sql import prediction


def _is_id(field_index: int) -> str:
    return f"regexp_full_match(f[{field_index}], '[0-9]{{1,18}}')"


_VALIDATED_LINES = f"""(
    SELECT *, CASE
        WHEN len(f) < 6 THEN 'too_short'
        WHEN NOT ({_is_id(1)} AND {_is_id(2)} AND {_is_id(5)}) THEN 'bad_id'
        WHEN f[3] NOT IN ('1', '2', '3', '4') THEN 'bad_behavior'
        WHEN NOT regexp_full_match(f[6], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3])')
          OR f[6] LIKE '0000%' OR try_strptime(f[6], '%Y-%m-%d %H') IS NULL THEN 'bad_time'
        ELSE 'good' END AS verdict
    FROM (SELECT *, string_split(line, ',') AS f FROM behavior_lines))"""

READ_BEHAVIOR_LOG = f"""
SELECT file_name, line_no, try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS item_id,
       try_cast(f[3] AS INT) AS behavior, nullif(f[4], '') AS user_geohash,
       try_cast(f[5] AS BIGINT) AS category_id, try_strptime(f[6], '%Y-%m-%d %H') AS event_time
FROM {_VALIDATED_LINES} WHERE verdict = 'good'
"""

READ_ITEM_CATALOG = f"""
SELECT file_name, line_no, try_cast(f[1] AS BIGINT) AS item_id, nullif(f[2], '') AS item_geohash,
       try_cast(f[3] AS BIGINT) AS category_id
FROM (SELECT *, string_split(line, ',') AS f FROM catalog_lines) WHERE {_is_id(1)} AND {_is_id(3)}
"""

VALIDATE_BEHAVIOR_FILES = f"""
SELECT file_name, count(*) AS lines, count(*) FILTER (verdict = 'good') AS good,
       count(*) FILTER (verdict = 'too_short') AS too_short,
       count(*) FILTER (verdict = 'bad_id') AS bad_id,
       count(*) FILTER (verdict = 'bad_behavior') AS bad_behavior,
       count(*) FILTER (verdict = 'bad_time') AS bad_time,
       min(line_no) FILTER (verdict <> 'good') AS first_bad_line,
       bool_and(verdict = 'good') AS accepted
FROM {_VALIDATED_LINES} GROUP BY file_name
"""

MERGE_CATALOG_EXPORT = f"""
WITH stored AS (SELECT DISTINCT item_id, item_geohash, category_id FROM item_catalog),
exported AS (SELECT DISTINCT item_id, item_geohash, category_id FROM ({READ_ITEM_CATALOG})),
differing AS ((FROM stored EXCEPT FROM exported) UNION (FROM exported EXCEPT FROM stored))
SELECT *, 'kept' AS change FROM stored WHERE item_id NOT IN (SELECT item_id FROM exported)
UNION ALL
SELECT *, CASE WHEN item_id NOT IN (SELECT item_id FROM stored) THEN 'inserted'
               WHEN item_id IN (SELECT item_id FROM differing) THEN 'updated'
               ELSE 'unchanged' END
FROM exported
"""

PREDICT_PURCHASES_FROM_FILES = f"""
WITH loaded AS ({READ_BEHAVIOR_LOG}), item_catalog AS ({READ_ITEM_CATALOG})
FROM {prediction("loaded")}
"""
