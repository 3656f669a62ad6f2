-- Hourly breaches against the quota in force at the start of the hour.
WITH versions AS (
  SELECT id, any_value(name) AS name, any_value(email) AS email, any_value(quota) AS quota, NULL::TIMESTAMP AS valid_from
  FROM (SELECT DISTINCT id, name, email, quota FROM user_metadata WHERE id IS NOT NULL)
  GROUP BY id HAVING count(*) = 1
  UNION ALL
  SELECT id, any_value(name), any_value(email), any_value(quota), valid_from
  FROM (SELECT DISTINCT id, name, email, quota, timezone('UTC', changed_at) AS valid_from
        FROM user_updates WHERE id IS NOT NULL AND changed_at IS NOT NULL)
  GROUP BY id, valid_from HAVING count(*) = 1
), history AS (
  SELECT id, name, email, quota, valid_from,
         lead(valid_from) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
  FROM versions WINDOW w AS (PARTITION BY id ORDER BY valid_from ASC NULLS FIRST)
), users AS (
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
SELECT u.id, u.date, u.sum_bytes, h.quota FROM usage u JOIN history h
  ON u.id = h.id AND (h.valid_from IS NULL OR h.valid_from <= u.date) AND (h.valid_to IS NULL OR h.valid_to > u.date)
WHERE u.sum_bytes > h.quota
