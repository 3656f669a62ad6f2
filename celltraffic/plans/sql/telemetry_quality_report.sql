-- Per telemetry file: line counts by kind.
WITH l AS (
  SELECT *, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j FROM telemetry_lines
), p AS (
  SELECT source_file, line_no, line,
    CASE WHEN json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT') THEN timezone('UTC', to_timestamp(TRY_CAST(json_extract(j, '$.timestamp') AS BIGINT))) END AS ts,
    CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS id,
    CASE WHEN json_type(j, '$.metric') = 'VARCHAR' THEN json_extract_string(j, '$.metric') END AS metric,
    CASE WHEN json_type(j, '$.value') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.value') AS BIGINT) END AS value
  FROM l
), parsed AS (SELECT * FROM p WHERE line <> '---' AND line <> ''), k AS (
  SELECT *, line = '---' AS sep, line = '' AS blank,
         (ts IS NULL AND id IS NULL AND metric IS NULL AND value IS NULL) AS allnull FROM p)
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE sep) AS separators, count(*) FILTER (WHERE blank) AS blank,
  count(*) FILTER (WHERE NOT sep AND NOT blank AND allnull) AS invalid,
  count(*) FILTER (WHERE NOT sep AND NOT blank AND NOT allnull AND ts IS NULL) AS untimed,
  count(*) FILTER (WHERE NOT sep AND NOT blank AND NOT allnull AND (metric IS NULL OR metric NOT IN ('status', 'devices_count', 'battery'))) AS unknown_metric,
  count(*) FILTER (WHERE NOT sep AND NOT blank AND NOT allnull AND (value IS NULL OR (metric = 'battery' AND (value < 0 OR value > 100))
                          OR (metric = 'status' AND (value < -1 OR value > 1)))) AS bad_value
FROM k GROUP BY source_file
