-- Sensor ids per message type: volume, messages, devices, time range, numeric share.
WITH cur AS (
  SELECT * FROM telemetry
  QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY landed_ms DESC) = 1
), r AS (
  SELECT msgid, rpi, type, time, unnest(data) AS e FROM cur WHERE data IS NOT NULL AND len(data) > 0
), n AS (
  SELECT msgid, rpi, type, time, e.id AS sensor,
    CASE WHEN regexp_full_match(trim(e.v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(e.v) AS DOUBLE) END AS value
  FROM r
)
SELECT sensor, type, count(*) AS readings, count(DISTINCT msgid) AS messages, count(DISTINCT rpi) AS devices,
       min(time) AS first_time, max(time) AS last_time,
       CAST(count(value) AS DOUBLE) / count(*) AS numeric_share
FROM n GROUP BY sensor, type
