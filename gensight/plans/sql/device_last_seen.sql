-- Per device: messages, last event time, last landing and silence up to 2025-03-29 00:00 UTC.
WITH cur AS (
  SELECT * FROM telemetry
  QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY landed_ms DESC) = 1
)
SELECT rpi, count(*) AS messages, max(time) AS last_time, max(landed_ms) AS last_landed,
       1743206400000 - max(time) AS silent_ms
FROM cur WHERE rpi IS NOT NULL GROUP BY rpi
