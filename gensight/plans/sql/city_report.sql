-- Per city, March 2025: owners, active seconds and the most active owner.
WITH cur AS (
  SELECT * FROM telemetry
  QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY landed_ms DESC) = 1
), p AS (
  SELECT msgid, sessionid, rpi, time,
         trim(list_filter(data, lambda r: r.id = 'g01opetb')[1].v) AS b,
         trim(list_filter(data, lambda r: r.id = 'g01opete')[1].v) AS e
  FROM cur
  WHERE len(list_filter(data, lambda r: r.id = 'g01opetb')) > 0
    AND len(list_filter(data, lambda r: r.id = 'g01opete')) > 0
), n AS (
  SELECT msgid, sessionid, rpi, time,
    TRY_CAST(trunc(CASE WHEN regexp_full_match(b, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(b AS DOUBLE) END) AS BIGINT) AS tb,
    TRY_CAST(trunc(CASE WHEN regexp_full_match(e, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(e AS DOUBLE) END) AS BIGINT) AS te
  FROM p
),
runs AS (
  SELECT msgid AS id, te - tb AS active_ms, (te - tb) / 3600000.0 AS duration, sessionid, rpi, time
  FROM n WHERE te IS NOT NULL AND te <> 0
),
gen AS (
  SELECT * FROM gensets QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY time DESC NULLS LAST) = 1
), sf AS (
  SELECT broker_ts, partition_id, msg_offset, try(decode(value)) AS t FROM device_feed WHERE topic = 'status'
), sp AS (
  SELECT broker_ts, partition_id, msg_offset,
    CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN json_extract_string(t, '$.msgid') END AS msgid,
    CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN json_extract_string(t, '$.rpi') END AS rpi,
    CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN json_extract_string(t, '$.status') END AS status
  FROM sf
), l AS (
  SELECT * FROM sp WHERE msgid IS NOT NULL AND length(msgid) > 0
  QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY broker_ts DESC, partition_id DESC, msg_offset DESC) = 1
), slog AS (
  SELECT l.msgid, l.rpi, gen.userid,
    CASE WHEN regexp_full_match(regexp_extract(l.msgid, '-([^-]*)-[^-]*$', 1), '[0-9]+')
         THEN TRY_CAST(regexp_extract(l.msgid, '-([^-]*)-[^-]*$', 1) AS BIGINT) END AS time,
    CAST(CASE WHEN l.status = 'online' THEN 1 WHEN l.status = 'offline' THEN 0 END AS SMALLINT) AS status,
    l.status AS messenger
  FROM l LEFT JOIN gen ON gen.msgid = l.rpi
), own AS (SELECT DISTINCT msgid FROM owners
), dev_act AS (
  SELECT rpi, sum(active_ms) AS a FROM runs
  WHERE time >= 1740787200000 AND time < 1743206400000 AND active_ms IS NOT NULL AND active_ms >= 0 GROUP BY rpi
), dev_disc AS (
  SELECT rpi, count(*) AS d FROM slog WHERE status = 0 AND time >= 1740787200000 AND time < 1743206400000 GROUP BY rpi
), per_owner AS (
  SELECT gen.userid, sum(dev_act.a) AS a, sum(dev_disc.d) AS d
  FROM gen LEFT JOIN dev_act ON dev_act.rpi = gen.msgid LEFT JOIN dev_disc ON dev_disc.rpi = gen.msgid
  WHERE gen.userid IS NOT NULL GROUP BY gen.userid
), urows AS (
  SELECT own.msgid AS user_id, CAST(floor(coalesce(per_owner.a, 0) / 1000) AS BIGINT) AS total_time_active,
         CAST(coalesce(per_owner.d, 0) AS BIGINT) AS disconnects_count
  FROM own LEFT JOIN per_owner ON per_owner.userid = own.msgid
), ureport AS (
  SELECT sha256(to_json(['user', user_id, '1740787200000', '1743206400000'])) AS id, user_id,
         rank() OVER (ORDER BY total_time_active DESC) AS rank, total_time_active, disconnects_count,
         CAST(1743206400000 AS BIGINT) AS time
  FROM urows
), city_dev AS (
  SELECT gen.city, gen.userid, coalesce(sum(dev_act.a), 0) AS a
  FROM gen LEFT JOIN dev_act ON dev_act.rpi = gen.msgid WHERE gen.city IS NOT NULL GROUP BY gen.city, gen.userid
), creport AS (
  SELECT sha256(to_json(['city', CAST(city AS VARCHAR), '1740787200000', '1743206400000'])) AS id, CAST(city AS VARCHAR) AS city_id,
         count(userid) AS total_user, CAST(floor(sum(a) / 1000) AS BIGINT) AS total_time_active,
         arg_min(userid, (-a, userid)) FILTER (WHERE userid IS NOT NULL AND a > 0) AS top_user,
         CAST(1743206400000 AS BIGINT) AS time
  FROM city_dev GROUP BY city
), freport AS (
  SELECT sha256(to_json(['fleet', '1740787200000', '1743206400000'])) AS id, count(*) AS total_user, CAST(1740787200000 AS BIGINT) AS start,
         CAST(1743206400000 AS BIGINT) AS stop, CAST(coalesce(sum(disconnects_count), 0) AS BIGINT) AS disconnect,
         arg_min(user_id, (-total_time_active, user_id)) FILTER (WHERE total_time_active > 0) AS top_user,
         CAST(1743206400000 AS BIGINT) AS time
  FROM ureport
)
SELECT * FROM creport
