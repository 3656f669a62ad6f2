-- Streamed antenna state: latest value per antenna and metric.
WITH l AS (
  SELECT *, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j FROM telemetry_lines
), p AS (
  SELECT source_file, line_no, line,
    CASE WHEN json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT') THEN timezone('UTC', to_timestamp(TRY_CAST(json_extract(j, '$.timestamp') AS BIGINT))) END AS ts,
    CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS id,
    CASE WHEN json_type(j, '$.metric') = 'VARCHAR' THEN json_extract_string(j, '$.metric') END AS metric,
    CASE WHEN json_type(j, '$.value') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.value') AS BIGINT) END AS value
  FROM l
), parsed AS (SELECT * FROM p WHERE line <> '---' AND line <> ''), r AS (
  SELECT *, row_number() OVER (PARTITION BY id, metric ORDER BY ts DESC, source_file DESC, line_no DESC) AS rn
  FROM parsed WHERE id IS NOT NULL AND metric IS NOT NULL AND value IS NOT NULL AND ts IS NOT NULL)
SELECT id, metric, value, ts AS "timestamp" FROM r WHERE rn = 1
