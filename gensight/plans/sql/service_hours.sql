-- Run hours of each device since its last oil service.
WITH n AS (
  SELECT try(decode(value)) AS t FROM device_feed WHERE topic = 'mongodb'
), s AS (
  SELECT json_extract_string(t, '$.rpi') AS rpi, max(CAST(json_extract(t, '$.at') AS BIGINT)) AS last_service
  FROM n WHERE json_valid(t) AND json_type(t) = 'OBJECT' AND json_type(t, '$.rpi') = 'VARCHAR'
    AND json_type(t, '$.at') IN ('UBIGINT', 'BIGINT') AND json_type(t, '$.tags') = 'ARRAY'
    AND list_contains(list_transform(CAST(json_extract(t, '$.tags') AS JSON[]), lambda tag: CAST(tag AS VARCHAR)), '"oil"')
  GROUP BY 1
), r AS (
  SELECT l.rpi, l.begin_ms, l.end_ms, s.last_service
  FROM (@run_ledger@) AS l LEFT JOIN s ON s.rpi = l.rpi
), d AS (
  SELECT rpi, count(*) AS runs, sum(end_ms - greatest(begin_ms, coalesce(last_service, begin_ms))) / 3600000.0 AS hours
  FROM r WHERE last_service IS NULL OR end_ms > last_service GROUP BY rpi
), k AS (SELECT rpi FROM r UNION SELECT rpi FROM s)
SELECT k.rpi, s.last_service, coalesce(d.runs, 0) AS runs, coalesce(d.hours, 0) AS hours
FROM k LEFT JOIN s ON s.rpi = k.rpi LEFT JOIN d ON d.rpi = k.rpi
