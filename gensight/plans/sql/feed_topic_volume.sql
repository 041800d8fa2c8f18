-- Hourly records, bytes and distinct keys per topic by broker arrival time (UTC).
SELECT topic, date_trunc('hour', broker_ts AT TIME ZONE 'UTC') AS hour, count(*) AS records,
       sum(octet_length(value)) AS bytes, count(DISTINCT key) AS keys
FROM device_feed GROUP BY ALL
