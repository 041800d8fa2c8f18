-- Every run to date with how it ended and how long it ran.
WITH f AS (
  SELECT topic, broker_ts, partition_id, msg_offset, try(decode(value)) AS t FROM device_feed WHERE topic IN ('messenger', 'status')
), o AS (
  SELECT * FROM f WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
), fed AS (
  SELECT json_extract_string(t, '$.msgid') AS msgid, json_extract_string(t, '$.sessionid') AS sessionid,
    CASE WHEN json_type(t, '$.time') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(t, '$.time') AS BIGINT) END AS time,
    CASE WHEN json_type(t, '$.data') = 'ARRAY' THEN
      list_transform(CAST(json_extract(t, '$.data') AS JSON[]),
                     lambda e: {'id': json_extract_string(e, '$.id'), 'v': json_extract_string(e, '$.v')}) END AS data
  FROM o WHERE topic = 'messenger' AND json_extract_string(t, '$.msgid') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY broker_ts DESC, partition_id DESC, msg_offset DESC) = 1
), cur AS (
  SELECT msgid, sessionid, time, data FROM telemetry WHERE msgid NOT IN (SELECT msgid FROM fed)
  QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY landed_ms DESC) = 1
), e AS (
  SELECT sessionid, time, trim(list_filter(data, lambda r: r.id = 'g01opete')[1].v) AS e,
         regexp_extract(sessionid, '^(.*)-([^-]*)-[^-]*$', 1) AS rpi, regexp_extract(sessionid, '-([^-]*)-[^-]*$', 1) AS b
  FROM (SELECT * FROM cur UNION ALL SELECT * FROM fed)
), m AS (
  SELECT sessionid, rpi, TRY_CAST(b AS BIGINT) AS begin_ms, time,
    TRY_CAST(trunc(CASE WHEN regexp_full_match(e, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(e AS DOUBLE) END) AS BIGINT) AS stop
  FROM e WHERE regexp_full_match(b, '[0-9]+')
), r AS (
  SELECT sessionid, rpi, begin_ms, greatest(max(time), begin_ms) AS last_time,
         max(stop) FILTER (WHERE stop <> 0 AND stop >= begin_ms) AS stop
  FROM m WHERE begin_ms IS NOT NULL GROUP BY sessionid, rpi, begin_ms
), off AS (
  SELECT rpi, TRY_CAST(regexp_extract(msgid, '-([^-]*)-[^-]*$', 1) AS BIGINT) AS time FROM (
    SELECT json_extract_string(t, '$.rpi') AS rpi, json_extract_string(t, '$.msgid') AS msgid,
           json_extract_string(t, '$.status') AS status
    FROM o WHERE topic = 'status' AND length(json_extract_string(t, '$.msgid')) > 0
    QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY broker_ts DESC, partition_id DESC, msg_offset DESC) = 1)
  WHERE status = 'offline'
), n AS (
  SELECT r.*, (SELECT min(x.begin_ms) FROM r AS x WHERE x.rpi = r.rpi AND x.begin_ms > r.begin_ms) AS next_run FROM r
)
SELECT sessionid, rpi, begin_ms, last_time, coalesce(stop, last_time) AS end_ms,
  CASE WHEN stop IS NOT NULL THEN 'stop'
       WHEN EXISTS (SELECT 1 FROM off WHERE off.rpi = n.rpi AND off.time >= n.last_time
                    AND (n.next_run IS NULL OR off.time < n.next_run)) THEN 'offline'
       WHEN next_run IS NOT NULL THEN 'lost' ELSE 'open' END AS ended_by,
  (coalesce(stop, last_time) - begin_ms) / 3600000.0 AS hours
FROM n
