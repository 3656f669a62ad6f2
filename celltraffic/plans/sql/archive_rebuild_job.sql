-- Each accepted message once, after known device faults were repaired.
WITH obj AS (
  SELECT value, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
  FROM (SELECT DISTINCT value, try(decode(value)) AS txt FROM device_messages)
), named AS (
  SELECT *, CASE WHEN coalesce(json_type(j, '$.timestamp'), 'NULL') = 'NULL' THEN json_extract(j, '$.timestmap') ELSE json_extract(j, '$.timestamp') END AS f_ts,
         json_extract(j, '$.bytes') AS f_bytes, json_type(j, '$.id') AS t_id, json_type(j, '$.antenna_id') AS t_ant, json_type(j, '$.app') AS t_app
  FROM obj
), typed AS (
  SELECT *, json_extract_string(f_ts, '$') AS s_ts, json_extract_string(f_bytes, '$') AS s_bytes,
         CASE WHEN json_type(f_ts) = 'VARCHAR' AND regexp_full_match(json_extract_string(f_ts, '$'), '-?[0-9]+') THEN 'BIGINT' ELSE json_type(f_ts) END AS t_ts,
         CASE WHEN json_type(f_bytes) = 'VARCHAR' AND regexp_full_match(json_extract_string(f_bytes, '$'), '-?[0-9]+') THEN 'BIGINT' ELSE json_type(f_bytes) END AS t_bytes
  FROM named
), decoded AS (
  SELECT *,
    CASE WHEN t_ts IN ('UBIGINT', 'BIGINT') AND TRY_CAST(s_ts AS BIGINT) BETWEEN 946684800000 AND 4102444799999
           THEN make_timestamp(1000 * TRY_CAST(s_ts AS BIGINT))
         WHEN t_ts IN ('UBIGINT', 'BIGINT') THEN timezone('UTC', to_timestamp(TRY_CAST(s_ts AS BIGINT)))
         WHEN t_ts = 'VARCHAR' AND regexp_full_match(s_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)') THEN timezone('UTC', TRY_CAST(s_ts AS TIMESTAMPTZ)) END AS ts
  FROM typed
)
SELECT ts AS "timestamp", json_extract_string(j, '$.id') AS id, json_extract_string(j, '$.antenna_id') AS antenna_id,
       CASE WHEN t_bytes IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(s_bytes AS BIGINT) END AS bytes, json_extract_string(j, '$.app') AS app,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour
FROM decoded
WHERE j IS NOT NULL AND ts >= TIMESTAMP '2000-01-01' AND ts < TIMESTAMP '2100-01-01'
  AND coalesce(t_bytes, 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT') AND t_id = 'VARCHAR'
  AND coalesce(t_ant, 'NULL') IN ('NULL', 'VARCHAR') AND coalesce(t_app, 'NULL') IN ('NULL', 'VARCHAR')
