-- One-minute write counts per device; a write landing over 600000 ms after its window is not counted.
WITH r AS (
  SELECT rpi, msgid, landed_ms, time - ((time % 60000) + 60000) % 60000 AS window_start
  FROM telemetry WHERE rpi IS NOT NULL AND time IS NOT NULL
)
SELECT rpi, window_start, count(*) AS rows, count(DISTINCT msgid) AS messages
FROM r WHERE landed_ms <= window_start + 660000 GROUP BY rpi, window_start
