-- Hourly bytes by antenna and app with antenna, app and overall subtotals.
WITH users AS (
  SELECT id, any_value(name) AS name, any_value(email) AS email, any_value(quota) AS quota
  FROM (SELECT DISTINCT id, name, email, quota FROM user_metadata WHERE id IS NOT NULL)
  GROUP BY id HAVING count(*) = 1
), enriched AS (
  SELECT timezone('UTC', a."timestamp") AS ts, a.id, a.antenna_id, a.bytes, a.app, u.name, u.email, u.quota
  FROM usage_archive a JOIN users u ON a.id = u.id
), h AS (SELECT date_trunc('hour', ts) AS hour, antenna_id, app, bytes FROM enriched WHERE ts IS NOT NULL)
SELECT hour, 'antenna_app' AS level, antenna_id, app, CAST(sum(bytes) AS BIGINT) AS sum_bytes FROM h GROUP BY hour, antenna_id, app
UNION ALL SELECT hour, 'antenna', antenna_id, NULL, CAST(sum(bytes) AS BIGINT) FROM h GROUP BY hour, antenna_id
UNION ALL SELECT hour, 'app', NULL, app, CAST(sum(bytes) AS BIGINT) FROM h GROUP BY hour, app
UNION ALL SELECT hour, 'total', NULL, NULL, CAST(sum(bytes) AS BIGINT) FROM h GROUP BY hour
