-- Runs of consecutive breach hours per device.
WITH users AS (
  SELECT id, any_value(name) AS name, any_value(email) AS email, any_value(quota) AS quota
  FROM (SELECT DISTINCT id, name, email, quota FROM user_metadata WHERE id IS NOT NULL)
  GROUP BY id HAVING count(*) = 1
), enriched AS (
  SELECT timezone('UTC', a."timestamp") AS ts, a.id, a.antenna_id, a.bytes, a.app, u.name, u.email, u.quota
  FROM usage_archive a JOIN users u ON a.id = u.id
), usage AS (
  SELECT id, date_trunc('hour', ts) AS date, CAST(sum(bytes) AS BIGINT) AS sum_bytes, any_value(quota) AS quota, any_value(email) AS email
  FROM enriched WHERE ts IS NOT NULL GROUP BY id, date_trunc('hour', ts)
), b AS (SELECT id, date, sum_bytes FROM usage WHERE sum_bytes > quota),
r AS (SELECT *, epoch(date) // 3600 - row_number() OVER (PARTITION BY id ORDER BY date) AS grp FROM b)
SELECT id, min(date) AS first_hour, max(date) AS last_hour, CAST(count(*) AS INTEGER) AS hours,
       CAST(sum(sum_bytes) AS BIGINT) AS total_bytes
FROM r GROUP BY id, grp
