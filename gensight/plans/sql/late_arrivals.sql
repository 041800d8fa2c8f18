-- Per device: writes landing more than 300000 ms after their event time.
SELECT rpi, count(*) AS rows, count(*) FILTER (WHERE landed_ms - time > 300000) AS late,
       max(landed_ms - time) AS max_delay,
       CAST(count(*) FILTER (WHERE landed_ms - time > 300000) AS DOUBLE) / count(*) AS share_late
FROM telemetry WHERE rpi IS NOT NULL AND time IS NOT NULL GROUP BY rpi
