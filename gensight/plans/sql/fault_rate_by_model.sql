-- Faults per 1000 numeric readings of limited sensors, by genset type, size and sensor.
WITH cur AS (
  SELECT * FROM telemetry
  QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY landed_ms DESC) = 1
), gen AS (
  SELECT * FROM gensets QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY time DESC NULLS LAST) = 1
), r AS (
  SELECT rpi, unnest(data) AS e FROM cur WHERE data IS NOT NULL AND len(data) > 0
), n AS (
  SELECT rpi, e.id AS sensor,
    CASE WHEN regexp_full_match(trim(e.v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(e.v) AS DOUBLE) END AS value
  FROM r
), j AS (
  SELECT n.rpi, n.sensor, gen.type, gen.size,
         (l.lo IS NOT NULL AND n.value < l.lo) OR (l.hi IS NOT NULL AND n.value > l.hi) AS bad
  FROM n JOIN sensor_limits l ON l.sensor = n.sensor LEFT JOIN gen ON gen.msgid = n.rpi
  WHERE n.value IS NOT NULL
)
SELECT type, size, sensor, count(*) AS readings, count(*) FILTER (WHERE bad) AS faults,
       count(DISTINCT rpi) AS devices, count(*) FILTER (WHERE bad) * 1000.0 / count(*) AS per_1000
FROM j GROUP BY ALL
