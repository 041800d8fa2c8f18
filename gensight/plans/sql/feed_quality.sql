-- Per topic: records, unreadable payloads, objects without a msgid string, null keys, redeliveries.
WITH f AS (
  SELECT topic, key, value, try(decode(value)) AS t FROM device_feed
), v AS (
  SELECT topic, key, value, CASE WHEN coalesce(json_valid(t), false) THEN t END AS j FROM f
), q AS (
  SELECT topic, key, value,
         coalesce(CASE WHEN j IS NOT NULL THEN json_type(j) = 'OBJECT' END, false) AS obj,
         coalesce(CASE WHEN j IS NOT NULL THEN json_type(j, '$.msgid') = 'VARCHAR'
                                              AND length(json_extract_string(j, '$.msgid')) > 0 END, false) AS has_id
  FROM v
), c AS (
  SELECT topic, sum(n - 1) AS redelivered FROM (
    SELECT topic, key, value, count(*) AS n FROM device_feed GROUP BY topic, key, value
  ) GROUP BY topic
)
SELECT q.topic, count(*) AS records, count(*) FILTER (WHERE NOT obj) AS bad_json,
       count(*) FILTER (WHERE obj AND NOT has_id) AS no_msgid,
       count(*) FILTER (WHERE key IS NULL) AS null_key,
       CAST(any_value(c.redelivered) AS BIGINT) AS redelivered
FROM q JOIN c USING (topic) GROUP BY q.topic
