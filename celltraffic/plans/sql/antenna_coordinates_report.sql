-- Per antenna, day and place: traffic beside the last battery, device count and status reported from there.
WITH surveys AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS until FROM (SELECT DISTINCT * FROM antenna_positions)
), l AS (
  SELECT *, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j FROM telemetry_lines
), p AS (
  SELECT source_file, line_no, line,
    CASE WHEN json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT') THEN timezone('UTC', to_timestamp(TRY_CAST(json_extract(j, '$.timestamp') AS BIGINT))) END AS ts,
    CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS id,
    CASE WHEN json_type(j, '$.metric') = 'VARCHAR' THEN json_extract_string(j, '$.metric') END AS metric,
    CASE WHEN json_type(j, '$.value') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.value') AS BIGINT) END AS value
  FROM l
), parsed AS (SELECT * FROM p WHERE line <> '---' AND line <> ''), readings AS (
  SELECT p.id AS antenna_id, CAST(ts AS DATE) AS day, metric, value, ts, s.valid_from AS placed_at, latitude, longitude,
         row_number() OVER (PARTITION BY p.id, CAST(ts AS DATE), s.valid_from, metric ORDER BY ts DESC, source_file DESC, line_no DESC) AS rn
  FROM parsed p LEFT JOIN surveys s ON p.id = s.id AND ts >= s.valid_from AND (s.until IS NULL OR ts < s.until)
  WHERE p.id IS NOT NULL AND metric IS NOT NULL AND value IS NOT NULL AND ts IS NOT NULL
), tel AS (
  SELECT antenna_id, day, placed_at, latitude, longitude,
         max(CASE WHEN metric = 'battery' AND rn = 1 THEN value END) AS last_battery,
         max(CASE WHEN metric = 'devices_count' AND rn = 1 THEN value END) AS last_devices_count,
         max(CASE WHEN metric = 'status' AND rn = 1 THEN value END) AS last_status,
         count(*) FILTER (WHERE metric = 'status' AND value = -1) AS error_reports,
         max(ts) AS last_report
  FROM readings GROUP BY ALL
), load AS (
  SELECT antenna_id, CAST(u."timestamp" AS DATE) AS day, s.valid_from AS placed_at, latitude, longitude,
         count(*) AS records, CAST(sum(bytes) AS BIGINT) AS sum_bytes, count(DISTINCT u.id) AS devices
  FROM (SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp") FROM usage_archive) u
  LEFT JOIN surveys s ON u.antenna_id = s.id AND u."timestamp" >= s.valid_from AND (s.until IS NULL OR u."timestamp" < s.until)
  WHERE u."timestamp" IS NOT NULL AND antenna_id IS NOT NULL GROUP BY ALL
)
SELECT coalesce(l.antenna_id, t.antenna_id) AS antenna_id, coalesce(l.day, t.day) AS day, coalesce(l.placed_at, t.placed_at) AS placed_at,
       coalesce(l.latitude, t.latitude) AS latitude, coalesce(l.longitude, t.longitude) AS longitude, l.records, l.sum_bytes, l.devices,
       t.last_battery, t.last_devices_count, t.last_status, t.error_reports, t.last_report
FROM load l FULL OUTER JOIN tel t ON l.antenna_id = t.antenna_id AND l.day = t.day AND l.placed_at IS NOT DISTINCT FROM t.placed_at
