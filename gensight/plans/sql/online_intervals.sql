-- Online periods: each online status with the next status of the device when offline.
WITH gen AS (
  SELECT * FROM gensets QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY time DESC NULLS LAST) = 1
), f AS (
  SELECT broker_ts, partition_id, msg_offset, try(decode(value)) AS t FROM device_feed WHERE topic = 'status'
), p AS (
  SELECT broker_ts, partition_id, msg_offset,
    CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN json_extract_string(t, '$.msgid') END AS msgid,
    CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN json_extract_string(t, '$.rpi') END AS rpi,
    CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN json_extract_string(t, '$.status') END AS status
  FROM f
), l AS (
  SELECT * FROM p WHERE msgid IS NOT NULL AND length(msgid) > 0
  QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY broker_ts DESC, partition_id DESC, msg_offset DESC) = 1
), slog AS (
  SELECT l.msgid, l.rpi, gen.userid,
    CASE WHEN regexp_full_match(regexp_extract(l.msgid, '-([^-]*)-[^-]*$', 1), '[0-9]+')
         THEN TRY_CAST(regexp_extract(l.msgid, '-([^-]*)-[^-]*$', 1) AS BIGINT) END AS time,
    CAST(CASE WHEN l.status = 'online' THEN 1 WHEN l.status = 'offline' THEN 0 END AS SMALLINT) AS status,
    l.status AS messenger
  FROM l LEFT JOIN gen ON gen.msgid = l.rpi
), s AS (
  SELECT rpi, msgid, time, status,
    lead(status) OVER (PARTITION BY rpi ORDER BY time, msgid) AS ns,
    lead(time) OVER (PARTITION BY rpi ORDER BY time, msgid) AS nt
  FROM slog WHERE rpi IS NOT NULL AND time IS NOT NULL AND status IN (0, 1)
)
SELECT rpi, msgid AS online_msgid, time AS online_time, CASE WHEN ns = 0 THEN nt END AS offline_time,
       (CASE WHEN ns = 0 THEN nt END - time) / 1000.0 AS seconds
FROM s WHERE status = 1
