-- Next-day hourly forecast per antenna: mean of the same hour over the previous seven days.
WITH t AS (SELECT timezone('UTC', "timestamp") AS ts, antenna_id, bytes FROM usage_archive WHERE "timestamp" IS NOT NULL),
target AS (SELECT CAST(max(ts) AS DATE) + 1 AS d FROM t),
a AS (SELECT * FROM t WHERE antenna_id IS NOT NULL),
firsts AS (SELECT antenna_id, min(CAST(ts AS DATE)) AS first_day FROM a GROUP BY 1),
ant AS (SELECT antenna_id, least(7, target.d - first_day) AS days_observed FROM firsts, target WHERE first_day < target.d),
recent AS (
  SELECT antenna_id, hour(ts) AS hod, sum(bytes) AS b FROM a, target
  WHERE CAST(ts AS DATE) >= target.d - 7 AND CAST(ts AS DATE) < target.d GROUP BY 1, 2),
grid AS (SELECT antenna_id, days_observed, h.hod FROM ant, range(24) h(hod))
SELECT g.antenna_id, CAST(target.d AS TIMESTAMP) + g.hod * INTERVAL 1 HOUR AS hour,
       CAST(coalesce(r.b, 0) AS DOUBLE) / g.days_observed AS forecast_bytes, CAST(g.days_observed AS INTEGER) AS days_observed
FROM grid g LEFT JOIN recent r ON g.antenna_id = r.antenna_id AND g.hod = r.hod, target
