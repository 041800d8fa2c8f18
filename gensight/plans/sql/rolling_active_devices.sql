-- Exact number of devices active in the 7 and 30 days up to each day with a message.
WITH d AS (
  SELECT DISTINCT CAST(floor(time / 86400000.0) AS BIGINT) AS n, rpi FROM telemetry WHERE rpi IS NOT NULL AND time IS NOT NULL
)
SELECT DATE '1970-01-01' + CAST(t.n AS INTEGER) AS day,
  CAST(count(DISTINCT d.rpi) FILTER (WHERE d.n > t.n - 7) AS DOUBLE) AS devices_7d,
  CAST(count(DISTINCT d.rpi) AS DOUBLE) AS devices_30d
FROM (SELECT DISTINCT n FROM d) t JOIN d ON d.n BETWEEN t.n - 29 AND t.n
GROUP BY t.n
