-- Faulty readings of every landed write (repeats included) with the device owner.
WITH gen AS (
  SELECT * FROM gensets QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY time DESC NULLS LAST) = 1
), r AS (
  SELECT msgid, rpi, time, landed_ms, unnest(data) AS e, unnest(generate_series(1, len(data))) AS pos
  FROM telemetry WHERE data IS NOT NULL AND len(data) > 0
), n AS (
  SELECT msgid, rpi, time, landed_ms, CAST(pos AS INTEGER) AS pos, e.id AS sensor,
    CASE WHEN regexp_full_match(trim(e.v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(e.v) AS DOUBLE) END AS value
  FROM r
)
SELECT n.msgid, n.pos, n.landed_ms, n.sensor, n.value, n.rpi AS generator_id, gen.userid AS user_id, n.time
FROM n JOIN sensor_limits l ON l.sensor = n.sensor LEFT JOIN gen ON gen.msgid = n.rpi
WHERE n.value IS NOT NULL AND ((l.lo IS NOT NULL AND n.value < l.lo) OR (l.hi IS NOT NULL AND n.value > l.hi))
