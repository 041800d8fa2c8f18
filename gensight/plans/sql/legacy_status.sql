-- Old activity records (a Time key, no Generator_id key) as status rows, one per id.
WITH l AS (
  SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS line FROM legacy_feed
), o AS (
  SELECT line FROM l WHERE json_valid(line) AND json_type(line) = 'OBJECT'
    AND list_contains(json_keys(line), 'Time') AND NOT list_contains(json_keys(line), 'Generator_id')
), p AS (
  SELECT line, json_extract_string(line, '$.id') AS msgid, json_extract_string(line, '$.User_id') AS userid,
    CASE WHEN json_type(line, '$.Time') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(line, '$.Time') AS BIGINT) END AS time,
    CAST(CASE WHEN json_type(line, '$.type') = 'BOOLEAN'
              THEN CASE WHEN CAST(json_extract(line, '$.type') AS BOOLEAN) THEN 1 ELSE 0 END END AS SMALLINT) AS status,
    CASE WHEN json_type(line, '$.Created') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(line, '$.Created') AS BIGINT) END AS created
  FROM o
)
SELECT msgid, userid, time, status, created FROM p
QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY line COLLATE "binary") = 1
