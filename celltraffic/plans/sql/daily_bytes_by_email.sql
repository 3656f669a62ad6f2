-- Daily bytes per e-mail and the number of its devices with traffic.
WITH users AS (
  SELECT id, any_value(name) AS name, any_value(email) AS email, any_value(quota) AS quota
  FROM (SELECT DISTINCT id, name, email, quota FROM user_metadata WHERE id IS NOT NULL)
  GROUP BY id HAVING count(*) = 1
), enriched AS (
  SELECT timezone('UTC', a."timestamp") AS ts, a.id, a.antenna_id, a.bytes, a.app, u.name, u.email, u.quota
  FROM usage_archive a JOIN users u ON a.id = u.id
)
SELECT email, CAST(ts AS DATE) AS day, CAST(sum(bytes) AS BIGINT) AS sum_bytes, count(DISTINCT id) AS devices
FROM enriched WHERE ts IS NOT NULL GROUP BY ALL
