-- Per archive partition: rows, null times and rows whose time disagrees with the partition.
WITH a AS (SELECT *, timezone('UTC', "timestamp") AS ts FROM usage_archive)
SELECT year, month, day, hour, count(*) AS rows, count(*) FILTER (WHERE ts IS NULL) AS null_time,
       count(*) FILTER (WHERE ts IS NOT NULL AND (year IS DISTINCT FROM year(ts) OR month IS DISTINCT FROM month(ts)
                              OR day IS DISTINCT FROM day(ts) OR hour IS DISTINCT FROM hour(ts))) AS mismatched,
       min(ts) AS min_time, max(ts) AS max_time
FROM a GROUP BY year, month, day, hour
