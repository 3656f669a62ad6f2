-- Per antenna and day, the five-minute window with most bytes.
WITH a AS (SELECT timezone('UTC', "timestamp") AS ts, id, antenna_id, bytes, app FROM usage_archive), w AS (
  SELECT antenna_id, time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMP '1970-01-01') AS win, CAST(sum(bytes) AS BIGINT) AS sum_bytes
  FROM a WHERE ts IS NOT NULL AND bytes IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(win AS DATE) AS day,
         row_number() OVER (PARTITION BY antenna_id, CAST(win AS DATE) ORDER BY sum_bytes DESC, win) AS rn,
         sum(sum_bytes) OVER (PARTITION BY antenna_id, CAST(win AS DATE)) AS day_bytes
  FROM w)
SELECT antenna_id, day, win AS peak_window, sum_bytes AS peak_bytes, CAST(day_bytes AS BIGINT) AS day_bytes FROM r WHERE rn = 1
