-- Hours per finished run over all history (stop messages: end present and not 0).
WITH cur AS (
  SELECT * FROM telemetry
  QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY landed_ms DESC) = 1
), p AS (
  SELECT msgid, sessionid, rpi, time,
         trim(list_filter(data, lambda r: r.id = 'g01opetb')[1].v) AS b,
         trim(list_filter(data, lambda r: r.id = 'g01opete')[1].v) AS e
  FROM cur
  WHERE len(list_filter(data, lambda r: r.id = 'g01opetb')) > 0
    AND len(list_filter(data, lambda r: r.id = 'g01opete')) > 0
), n AS (
  SELECT msgid, sessionid, rpi, time,
    TRY_CAST(trunc(CASE WHEN regexp_full_match(b, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(b AS DOUBLE) END) AS BIGINT) AS tb,
    TRY_CAST(trunc(CASE WHEN regexp_full_match(e, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(e AS DOUBLE) END) AS BIGINT) AS te
  FROM p
)
SELECT msgid AS id, (te - tb) / 3600000.0 AS duration, sessionid, rpi, time
FROM n WHERE te IS NOT NULL AND te <> 0
