-- Genset table merged with generator records of the feed (greatest time; feed wins ties).
WITH f AS (
  SELECT broker_ts, partition_id, msg_offset, try(decode(value)) AS t FROM device_feed WHERE topic = 'generator'
), o AS (
  SELECT * FROM f WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
    AND json_type(t, '$.msgid') = 'VARCHAR' AND length(json_extract_string(t, '$.msgid')) > 0
), n AS (
  SELECT json_extract_string(t, '$.msgid') AS msgid, json_extract_string(t, '$.userid') AS userid,
    CASE WHEN json_type(t, '$.insatll') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(t, '$.insatll') AS BIGINT) END AS insatll,
    CASE WHEN json_type(t, '$.city') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(t, '$.city') AS SMALLINT) END AS city,
    CASE WHEN json_type(t, '$.size') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(t, '$.size') AS SMALLINT) END AS size,
    CASE WHEN json_type(t, '$.type') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(t, '$.type') AS SMALLINT) END AS type,
    CASE WHEN json_type(t, '$.time') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(t, '$.time') AS BIGINT) END AS time,
    1 AS src, broker_ts, partition_id, msg_offset
  FROM o
), u AS (
  SELECT msgid, userid, insatll, city, size, type, time, 0 AS src,
         NULL::TIMESTAMPTZ AS broker_ts, NULL::INTEGER AS partition_id, NULL::BIGINT AS msg_offset FROM gensets
  UNION ALL SELECT * FROM n
)
SELECT msgid, userid, insatll, city, size, type, time FROM u
QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY time DESC NULLS LAST, src DESC,
                           broker_ts DESC NULLS LAST, partition_id DESC NULLS LAST, msg_offset DESC NULLS LAST) = 1
