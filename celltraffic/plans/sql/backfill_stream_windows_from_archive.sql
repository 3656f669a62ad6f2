-- Five-minute antenna, device and app totals over the whole archive, every window counted.
WITH users AS (
  SELECT id, any_value(name) AS name, any_value(email) AS email, any_value(quota) AS quota
  FROM (SELECT DISTINCT id, name, email, quota FROM user_metadata WHERE id IS NOT NULL)
  GROUP BY id HAVING count(*) = 1
), enriched AS (
  SELECT timezone('UTC', a."timestamp") AS ts, a.id, a.antenna_id, a.bytes, a.app, u.name, u.email, u.quota
  FROM usage_archive a JOIN users u ON a.id = u.id
), b AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMP '1970-01-01') AS w FROM enriched WHERE ts IS NOT NULL)
SELECT w AS "timestamp", antenna_id AS id, CAST(sum(bytes) AS BIGINT) AS value, 'antenna_total_bytes' AS type FROM b GROUP BY 1, 2
UNION ALL SELECT w, id, CAST(sum(bytes) AS BIGINT), 'user_total_bytes' FROM b GROUP BY 1, 2
UNION ALL SELECT w, app, CAST(sum(bytes) AS BIGINT), 'app_total_bytes' FROM b GROUP BY 1, 2
