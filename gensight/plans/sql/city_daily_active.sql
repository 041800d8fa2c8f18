-- Run count, devices and active seconds per city and UTC day.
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
)
, gen AS (
  SELECT * FROM gensets
  QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY time DESC NULLS LAST) = 1
)
SELECT g.city, CAST(make_timestamp(CAST(floor(r.time / 86400000.0) AS BIGINT) * 86400000000) AS DATE) AS day,
       count(*) AS runs, count(DISTINCT r.rpi) AS devices, CAST(floor(sum(r.active_ms) / 1000) AS BIGINT) AS active_seconds
FROM runs r JOIN gen g ON g.msgid = r.rpi
WHERE r.time IS NOT NULL AND r.duration IS NOT NULL AND r.duration >= 0 AND g.city IS NOT NULL
GROUP BY ALL
