-- The three apps with most bytes per antenna and day.
WITH users AS (
  SELECT id, any_value(name) AS name, any_value(email) AS email, any_value(quota) AS quota
  FROM (SELECT DISTINCT id, name, email, quota FROM user_metadata WHERE id IS NOT NULL)
  GROUP BY id HAVING count(*) = 1
), enriched AS (
  SELECT timezone('UTC', a."timestamp") AS ts, a.id, a.antenna_id, a.bytes, a.app, u.name, u.email, u.quota
  FROM usage_archive a JOIN users u ON a.id = u.id
), s AS (
  SELECT antenna_id, CAST(ts AS DATE) AS day, app, CAST(sum(bytes) AS BIGINT) AS sum_bytes
  FROM enriched WHERE ts IS NOT NULL AND app IS NOT NULL AND bytes IS NOT NULL GROUP BY ALL
), r AS (SELECT *, CAST(row_number() OVER (PARTITION BY antenna_id, day ORDER BY sum_bytes DESC, app COLLATE "binary") AS INTEGER) AS rank FROM s)
SELECT antenna_id, day, rank, app, sum_bytes FROM r WHERE rank <= 3
