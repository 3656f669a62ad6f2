-- Activity sessions per device split by silences of 30 minutes or more.
WITH a AS (SELECT timezone('UTC', "timestamp") AS ts, id, antenna_id, bytes, app FROM usage_archive), o AS (
  SELECT *, lag(ts) OVER (PARTITION BY id ORDER BY ts) AS prev FROM a WHERE id IS NOT NULL AND ts IS NOT NULL
), s AS (
  SELECT *, max(CASE WHEN prev IS NULL OR ts - prev >= INTERVAL 30 MINUTE THEN ts END)
              OVER (PARTITION BY id ORDER BY ts) AS session_start FROM o
)
SELECT id, session_start, max(ts) AS last_event, count(*) AS events, CAST(sum(bytes) AS BIGINT) AS sum_bytes,
       count(DISTINCT antenna_id) AS antennas
FROM s GROUP BY id, session_start
