-- Distinct devices and rows per antenna and hour.
WITH a AS (SELECT timezone('UTC', "timestamp") AS ts, id, antenna_id, bytes, app FROM usage_archive)
SELECT antenna_id, date_trunc('hour', ts) AS hour, count(DISTINCT id) AS devices, count(*) AS records
FROM a WHERE ts IS NOT NULL GROUP BY ALL
