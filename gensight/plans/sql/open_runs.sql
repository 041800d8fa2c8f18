-- Sessions with no message whose first end reading is a non-zero number.
WITH cur AS (
  SELECT * FROM telemetry
  QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY landed_ms DESC) = 1
), m AS (
  SELECT sessionid, msgid, time,
    TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(list_filter(data, lambda r: r.id = 'g01opete')[1].v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                        THEN CAST(trim(list_filter(data, lambda r: r.id = 'g01opete')[1].v) AS DOUBLE) END) AS BIGINT) AS te
  FROM cur WHERE sessionid IS NOT NULL
), g AS (
  SELECT sessionid, bool_or(coalesce(te <> 0, false)) AS stop, bool_or(coalesce(te = 0, false)) AS has_start,
         max(time) AS last_time, count(DISTINCT msgid) AS messages
  FROM m GROUP BY sessionid
)
SELECT sessionid,
  CASE WHEN regexp_matches(sessionid, '-[^-]*-[^-]*$') THEN regexp_extract(sessionid, '^(.*)-[^-]*-[^-]*$', 1) END AS rpi,
  CASE WHEN regexp_full_match(regexp_extract(sessionid, '-([^-]*)-[^-]*$', 1), '[0-9]+')
       THEN TRY_CAST(regexp_extract(sessionid, '-([^-]*)-[^-]*$', 1) AS BIGINT) END AS begin_ms,
  has_start, last_time, messages
FROM g WHERE NOT stop
