-- Hourly count, mean, min and max per device and sensor over numeric readings.
WITH cur AS (
  SELECT * FROM telemetry
  QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY landed_ms DESC) = 1
), r AS (
  SELECT rpi, time, unnest(data) AS e FROM cur WHERE data IS NOT NULL AND len(data) > 0
), n AS (
  SELECT rpi, time, e.id AS sensor,
    CASE WHEN regexp_full_match(trim(e.v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(e.v) AS DOUBLE) END AS value
  FROM r
)
SELECT rpi, sensor, time - ((time % 3600000) + 3600000) % 3600000 AS hour_ms,
       count(*) AS n, avg(value) AS mean, min(value) AS min, max(value) AS max
FROM n WHERE rpi IS NOT NULL AND time IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
