-- Per e-mail and day: breaches, devices and bytes over quota.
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
)
SELECT email, CAST(date AS DATE) AS day, count(*) AS breaches, count(DISTINCT id) AS devices,
       CAST(sum(sum_bytes - quota) AS BIGINT) AS excess_bytes
FROM usage WHERE sum_bytes > quota GROUP BY ALL
