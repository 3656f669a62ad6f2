-- Each app's share of its antenna's hourly bytes.
WITH users AS (
  SELECT id, any_value(name) AS name, any_value(email) AS email, any_value(quota) AS quota
  FROM (SELECT DISTINCT id, name, email, quota FROM user_metadata WHERE id IS NOT NULL)
  GROUP BY id HAVING count(*) = 1
), enriched AS (
  SELECT timezone('UTC', a."timestamp") AS ts, a.id, a.antenna_id, a.bytes, a.app, u.name, u.email, u.quota
  FROM usage_archive a JOIN users u ON a.id = u.id
), a AS (
  SELECT antenna_id, date_trunc('hour', ts) AS hour, app, CAST(sum(bytes) AS BIGINT) AS sum_bytes
  FROM enriched WHERE ts IS NOT NULL AND bytes IS NOT NULL GROUP BY ALL
), t AS (SELECT *, CAST(sum(sum_bytes) OVER (PARTITION BY antenna_id, hour) AS BIGINT) AS antenna_bytes FROM a)
SELECT antenna_id, hour, app, sum_bytes, antenna_bytes,
       CASE WHEN antenna_bytes <> 0 THEN sum_bytes / antenna_bytes END AS share FROM t
