-- Closed 15-minute windows every 5 minutes of bytes per antenna.
WITH raw AS (
  SELECT *, try(decode(value)) AS txt FROM device_messages
), obj AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j FROM raw
), typed AS (
  SELECT *, json_type(j, '$.timestamp') AS t_ts, json_type(j, '$.bytes') AS t_bytes, json_type(j, '$.id') AS t_id,
         json_type(j, '$.antenna_id') AS t_ant, json_type(j, '$.app') AS t_app,
         json_extract_string(j, '$.timestamp') AS s_ts
  FROM obj
), decoded AS (
  SELECT *,
    CASE WHEN t_ts IN ('UBIGINT', 'BIGINT') THEN timezone('UTC', to_timestamp(TRY_CAST(s_ts AS BIGINT)))
         WHEN t_ts = 'VARCHAR' AND regexp_full_match(s_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)')
           THEN timezone('UTC', TRY_CAST(s_ts AS TIMESTAMPTZ)) END AS ev_ts,
    CASE WHEN t_id = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS ev_id,
    CASE WHEN t_ant = 'VARCHAR' THEN json_extract_string(j, '$.antenna_id') END AS ev_antenna,
    CASE WHEN t_bytes IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.bytes') AS BIGINT) END AS ev_bytes,
    CASE WHEN t_app = 'VARCHAR' THEN json_extract_string(j, '$.app') END AS ev_app,
    CASE
      WHEN j IS NULL
        OR NOT (t_ts IS NULL OR t_ts IN ('NULL', 'UBIGINT', 'BIGINT') OR (t_ts = 'VARCHAR' AND regexp_full_match(s_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)')))
        OR NOT (t_bytes IS NULL OR t_bytes IN ('NULL', 'UBIGINT', 'BIGINT'))
        OR NOT (t_id IS NULL OR t_id IN ('NULL', 'VARCHAR'))
        OR NOT (t_ant IS NULL OR t_ant IN ('NULL', 'VARCHAR'))
        OR NOT (t_app IS NULL OR t_app IN ('NULL', 'VARCHAR')) THEN 'malformed'
      WHEN t_ts IS NULL OR t_ts = 'NULL' THEN 'missing_timestamp'
      WHEN t_id IS NULL OR t_id = 'NULL' THEN 'missing_id'
    END AS first_reason
  FROM typed
), checked AS (
  SELECT *, coalesce(first_reason,
      CASE WHEN ev_ts IS NULL OR ev_ts < TIMESTAMP '2000-01-01' OR ev_ts >= TIMESTAMP '2100-01-01' THEN 'out_of_range' END) AS reason
  FROM decoded
), dtraffic AS (SELECT ev_ts AS ts, ev_id AS id, ev_antenna AS antenna_id, ev_bytes AS bytes, ev_app AS app FROM checked),
dhorizon AS (SELECT max(ts) - INTERVAL 1 MINUTE AS wm FROM dtraffic), sl AS (SELECT antenna_id, bytes, time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMP '1970-01-01') - k * INTERVAL 5 MINUTE AS window_start
  FROM dtraffic, range(3) r(k) WHERE ts IS NOT NULL)
SELECT antenna_id, window_start, CAST(sum(bytes) AS BIGINT) AS sum_bytes FROM sl
WHERE window_start + INTERVAL 15 MINUTE <= (SELECT wm FROM dhorizon) GROUP BY ALL
