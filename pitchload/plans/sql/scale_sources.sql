WITH n AS (
  SELECT 'positioning' AS table_name, count(*) AS rows FROM positioning
  UNION ALL SELECT 'wearable_periods', count(*) FROM wearable_periods
  UNION ALL SELECT 'rpe_answers', count(*) FROM rpe_answers
  UNION ALL SELECT 'readiness_answers', count(*) FROM readiness_answers
  UNION ALL SELECT 'external_load', count(*) FROM external_load)
SELECT table_name, 'source' AS stage, CAST(rows AS BIGINT) AS row_count FROM n
UNION ALL
SELECT table_name, 'scaled', CAST(rows * 21 AS BIGINT) FROM n
