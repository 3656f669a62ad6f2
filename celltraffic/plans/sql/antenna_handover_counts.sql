-- Consecutive-event antenna changes per (from, to) antenna pair.
WITH a AS (SELECT timezone('UTC', "timestamp") AS ts, id, antenna_id, bytes, app FROM usage_archive), o AS (
  SELECT id, antenna_id AS to_antenna, lag(antenna_id) OVER (PARTITION BY id ORDER BY ts, antenna_id) AS from_antenna
  FROM a WHERE id IS NOT NULL AND ts IS NOT NULL AND antenna_id IS NOT NULL)
SELECT from_antenna, to_antenna, count(*) AS handovers, count(DISTINCT id) AS devices
FROM o WHERE from_antenna IS NOT NULL AND from_antenna <> to_antenna GROUP BY ALL
