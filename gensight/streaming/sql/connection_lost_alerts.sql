-- Offline statuses whose device's last message before them, of those that landed in time, was not a stop.
WITH f AS (
  SELECT topic, partition_id, msg_offset, epoch_us(broker_ts) / 1000.0 AS landed, try(decode(value)) AS t FROM device_feed
), o AS (
  SELECT * FROM f WHERE topic IN ('messenger', 'status') AND t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
), m AS (
  SELECT rpi, time, landed_ms AS landed, trim(list_filter(data, lambda r: r.id = 'g01opete')[1].v) AS e FROM telemetry
  UNION ALL
  SELECT json_extract_string(t, '$.rpi'),
    CASE WHEN json_type(t, '$.time') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(t, '$.time') AS BIGINT) END, landed,
    CASE WHEN json_type(t, '$.data') = 'ARRAY' THEN trim(json_extract_string(
      list_filter(CAST(json_extract(t, '$.data') AS JSON[]), lambda r: json_extract_string(r, '$.id') = 'g01opete')[1], '$.v')) END
  FROM o WHERE topic = 'messenger'
), last AS (
  SELECT rpi, time, bool_or(coalesce(trunc(CASE WHEN regexp_full_match(e, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                                THEN CAST(e AS DOUBLE) END) <> 0, false)) AS stop
  FROM m WHERE rpi IS NOT NULL AND landed <= time + 600000 GROUP BY rpi, time
), s AS (
  SELECT json_extract_string(t, '$.msgid') AS msgid, json_extract_string(t, '$.rpi') AS rpi, landed,
    TRY_CAST(regexp_extract(json_extract_string(t, '$.msgid'), '-([0-9]+)-[^-]*$', 1) AS BIGINT) AS time,
    json_extract_string(t, '$.status') AS status
  FROM o WHERE topic = 'status' AND length(json_extract_string(t, '$.msgid')) > 0
  QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY landed, partition_id, msg_offset) = 1
), d AS (
  SELECT * FROM s WHERE status = 'offline' AND rpi IS NOT NULL AND landed <= time + 600000
    AND time + 600000 < greatest((SELECT max(landed_ms) FROM telemetry), (SELECT max(landed) FROM f))
), g AS (
  SELECT * FROM gensets QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY time DESC NULLS LAST, userid) = 1
)
SELECT d.msgid, d.rpi, d.time, last.time AS last_time, g.userid AS user_id
FROM d ASOF JOIN last ON last.rpi = d.rpi AND last.time <= d.time LEFT JOIN g ON g.msgid = d.rpi
WHERE NOT last.stop
