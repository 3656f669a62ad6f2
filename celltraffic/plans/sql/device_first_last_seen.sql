-- Per device: first and last event, rows, bytes and distinct antennas.
WITH a AS (SELECT timezone('UTC', "timestamp") AS ts, id, antenna_id, bytes, app FROM usage_archive)
SELECT id, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS records, CAST(sum(bytes) AS BIGINT) AS sum_bytes,
       count(DISTINCT antenna_id) AS antennas
FROM a WHERE id IS NOT NULL AND ts IS NOT NULL GROUP BY id
