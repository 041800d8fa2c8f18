-- 15-minute windows sliding by 5 minutes per device: mean g01eles, peak g01elevab, counted readings.
WITH r AS (
  SELECT rpi, time, landed_ms, unnest(data) AS e FROM telemetry
  WHERE rpi IS NOT NULL AND time IS NOT NULL AND data IS NOT NULL AND len(data) > 0
), n AS (
  SELECT rpi, time, landed_ms, e.id AS sensor,
    CASE WHEN regexp_full_match(trim(e.v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(e.v) AS DOUBLE) END AS value
  FROM r WHERE e.id IN ('g01eles', 'g01elevab')
), w AS (
  SELECT n.*, time - ((time % 300000) + 300000) % 300000 - k * 300000 AS window_start
  FROM n, range(0, 3) t(k) WHERE value IS NOT NULL
)
SELECT rpi, window_start, count(*) AS readings,
       avg(value) FILTER (WHERE sensor = 'g01eles') AS mean_s,
       max(value) FILTER (WHERE sensor = 'g01elevab') AS max_vab
FROM w WHERE landed_ms <= window_start + 1500000 GROUP BY rpi, window_start
