-- Hourly traffic of devices without any user row.
WITH a AS (SELECT timezone('UTC', "timestamp") AS ts, id, antenna_id, bytes, app FROM usage_archive)
SELECT id, date_trunc('hour', ts) AS hour, count(*) AS records, CAST(sum(bytes) AS BIGINT) AS sum_bytes
FROM a WHERE id IS NOT NULL AND ts IS NOT NULL
  AND id NOT IN (SELECT id FROM user_metadata WHERE id IS NOT NULL)
GROUP BY ALL
