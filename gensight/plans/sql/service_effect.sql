-- Run hours and faults in the week before and after each service visit.
WITH ledger AS (
@run_ledger@
), n AS (
  SELECT topic, broker_ts, partition_id, msg_offset, try(decode(value)) AS t FROM device_feed WHERE topic IN ('messenger', 'mongodb')
), o AS (
  SELECT * FROM n WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
), notes AS (
  SELECT json_extract_string(t, '$.rpi') AS rpi, CAST(json_extract(t, '$.at') AS BIGINT) AS visit,
    CASE WHEN json_type(t, '$.tags') = 'ARRAY' THEN list_transform(
      list_filter(CAST(json_extract(t, '$.tags') AS JSON[]), lambda tag: json_type(tag) = 'VARCHAR'),
      lambda tag: json_extract_string(tag, '$')) ELSE [] END AS tags
  FROM o WHERE topic = 'mongodb' AND json_type(t, '$.rpi') = 'VARCHAR' AND json_type(t, '$.at') IN ('UBIGINT', 'BIGINT')
), v AS (
  SELECT rpi, visit, array_to_string(list_sort(list_distinct(flatten(list(tags)))), ',') AS tags FROM notes GROUP BY rpi, visit
), fed AS (
  SELECT json_extract_string(t, '$.msgid') AS msgid, json_extract_string(t, '$.rpi') AS rpi,
    CASE WHEN json_type(t, '$.time') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(t, '$.time') AS BIGINT) END AS time,
    CASE WHEN json_type(t, '$.data') = 'ARRAY' THEN
      list_transform(CAST(json_extract(t, '$.data') AS JSON[]),
                     lambda e: {'id': json_extract_string(e, '$.id'), 'v': json_extract_string(e, '$.v')}) END AS data
  FROM o WHERE topic = 'messenger' AND json_extract_string(t, '$.msgid') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY broker_ts DESC, partition_id DESC, msg_offset DESC) = 1
), cur AS (
  SELECT msgid, rpi, time, data FROM telemetry WHERE msgid NOT IN (SELECT msgid FROM fed)
  QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY landed_ms DESC) = 1
), e AS (
  SELECT rpi, time, unnest(data) AS e FROM (SELECT * FROM cur UNION ALL SELECT * FROM fed)
), f AS (
  SELECT e.rpi, e.time FROM e JOIN sensor_limits l ON l.sensor = e.e.id
  WHERE CASE WHEN regexp_full_match(trim(e.e.v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(trim(e.e.v) AS DOUBLE) < l.lo OR CAST(trim(e.e.v) AS DOUBLE) > l.hi END
), w AS (
  SELECT *, 604800000 AS w, visit + 604800000 <= 1743206400000 AS ended FROM v
)
SELECT rpi, visit AS "at", tags,
  coalesce((SELECT sum(greatest(least(end_ms, w.visit) - greatest(begin_ms, w.visit - w.w), 0)) FROM ledger l WHERE l.rpi = w.rpi), 0) / 3600000.0 AS hours_before,
  CASE WHEN ended THEN coalesce((SELECT sum(greatest(least(end_ms, w.visit + w.w) - greatest(begin_ms, w.visit), 0))
                                 FROM ledger l WHERE l.rpi = w.rpi), 0) / 3600000.0 END AS hours_after,
  (SELECT count(*) FROM f WHERE f.rpi = w.rpi AND f.time >= w.visit - w.w AND f.time < w.visit) AS faults_before,
  CASE WHEN ended THEN (SELECT count(*) FROM f WHERE f.rpi = w.rpi AND f.time >= w.visit AND f.time < w.visit + w.w) END AS faults_after
FROM w
