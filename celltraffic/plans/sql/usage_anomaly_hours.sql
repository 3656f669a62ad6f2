-- Device-hours above mean + 3 population standard deviations of the device's hourly bytes.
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
), s AS (
  SELECT id, date, sum_bytes, count(*) OVER w AS n, avg(sum_bytes) OVER w AS mean_bytes, stddev_pop(sum_bytes) OVER w AS std_bytes
  FROM usage WHERE sum_bytes IS NOT NULL WINDOW w AS (PARTITION BY id))
SELECT id, date, sum_bytes, mean_bytes, std_bytes, (sum_bytes - mean_bytes) / std_bytes AS z
FROM s WHERE n >= 24 AND std_bytes > 0 AND sum_bytes > mean_bytes + 3 * std_bytes
