-- Current message table: per msgid the write with the greatest landed_ms.
SELECT msgid, sessionid, rpi, time, type, data, landed_ms
FROM telemetry
QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY landed_ms DESC) = 1
