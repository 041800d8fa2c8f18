-- Silences longer than 60000 ms between consecutive current messages of a device.
WITH cur AS (
  SELECT * FROM telemetry
  QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY landed_ms DESC) = 1
), s AS (
  SELECT rpi, msgid, time,
         lag(msgid) OVER (PARTITION BY rpi ORDER BY time, msgid) AS pm,
         lag(time) OVER (PARTITION BY rpi ORDER BY time, msgid) AS pt
  FROM cur WHERE rpi IS NOT NULL AND time IS NOT NULL
)
SELECT rpi, pm AS from_msgid, msgid AS to_msgid, pt AS from_time, time AS to_time, time - pt AS gap
FROM s WHERE time - pt > 60000
