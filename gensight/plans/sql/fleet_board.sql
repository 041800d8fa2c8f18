-- Per genset: owner, connection, current run, lifetime run hours and faults of the past day.
WITH f AS (
  SELECT broker_ts, partition_id, msg_offset, try(decode(value)) AS t FROM device_feed WHERE topic = 'messenger'
), fed AS (
  SELECT json_extract_string(t, '$.msgid') AS msgid, json_extract_string(t, '$.rpi') AS rpi,
    CASE WHEN json_type(t, '$.time') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(t, '$.time') AS BIGINT) END AS time,
    CASE WHEN json_type(t, '$.data') = 'ARRAY' THEN
      list_transform(CAST(json_extract(t, '$.data') AS JSON[]),
                     lambda e: {'id': json_extract_string(e, '$.id'), 'v': json_extract_string(e, '$.v')}) END AS data
  FROM f WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' AND json_extract_string(t, '$.msgid') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY broker_ts DESC, partition_id DESC, msg_offset DESC) = 1
), m AS (
  SELECT rpi, time, data FROM fed UNION ALL SELECT rpi, time, data FROM (
    SELECT * FROM telemetry WHERE msgid NOT IN (SELECT msgid FROM fed)
    QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY landed_ms DESC) = 1)
), seen AS (SELECT rpi, max(time) AS last_time FROM m GROUP BY rpi
), e AS (
  SELECT rpi, unnest(data) AS e FROM m WHERE time > 1743206400000 - 86400000 AND time <= 1743206400000
), v AS (
  SELECT rpi, e.id AS sensor,
    CASE WHEN regexp_full_match(trim(e.v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(e.v) AS DOUBLE) END AS value
  FROM e
), bad AS (
  SELECT v.rpi, count(*) AS n FROM v JOIN sensor_limits l ON l.sensor = v.sensor WHERE v.value < l.lo OR v.value > l.hi GROUP BY v.rpi
), runs AS (
  SELECT rpi, count(*) AS runs, sum(hours) AS hours, max(begin_ms) FILTER (WHERE ended_by = 'open') AS running_since
  FROM (@run_ledger@) GROUP BY rpi
)
SELECT g.msgid AS rpi, g.userid, s.status, seen.last_time, runs.running_since, coalesce(runs.runs, 0) AS runs,
       coalesce(runs.hours, 0) AS hours, coalesce(bad.n, 0) AS faults_24h
FROM (@upsert_gensets@) AS g LEFT JOIN (@current_device_status@) AS s ON s.rpi = g.msgid
LEFT JOIN seen ON seen.rpi = g.msgid LEFT JOIN runs ON runs.rpi = g.msgid LEFT JOIN bad ON bad.rpi = g.msgid
