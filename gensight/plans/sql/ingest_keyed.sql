-- Good messenger/status records (a JSON object with a non-empty msgid string), keyed on msgid.
WITH f AS (
  SELECT topic, try(decode(value)) AS t FROM device_feed WHERE topic IN ('messenger', 'status')
)
SELECT topic, json_extract_string(t, '$.msgid') AS key, t AS value FROM f
WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
  AND json_type(t, '$.msgid') = 'VARCHAR' AND length(json_extract_string(t, '$.msgid')) > 0
