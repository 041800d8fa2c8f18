-- Per (topic, key) of messenger and status records: the earliest record in broker order.
SELECT topic, decode(key) AS key, decode(value) AS value, broker_ts, partition_id, msg_offset
FROM device_feed WHERE topic IN ('messenger', 'status') AND key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, key ORDER BY broker_ts, partition_id, msg_offset) = 1
