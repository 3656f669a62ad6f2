-- Error status reports per antenna and hour.
WITH l AS (
  SELECT *, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j FROM telemetry_lines
), p AS (
  SELECT source_file, line_no, line,
    CASE WHEN json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT') THEN timezone('UTC', to_timestamp(TRY_CAST(json_extract(j, '$.timestamp') AS BIGINT))) END AS ts,
    CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS id,
    CASE WHEN json_type(j, '$.metric') = 'VARCHAR' THEN json_extract_string(j, '$.metric') END AS metric,
    CASE WHEN json_type(j, '$.value') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.value') AS BIGINT) END AS value
  FROM l
), parsed AS (SELECT * FROM p WHERE line <> '---' AND line <> '')
SELECT id, date_trunc('hour', ts) AS hour, count(*) AS error_reports, min(ts) AS first_error, max(ts) AS last_error
FROM parsed WHERE metric = 'status' AND value = -1 AND ts IS NOT NULL AND id IS NOT NULL GROUP BY ALL
