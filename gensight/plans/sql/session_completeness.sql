-- Per run: message counts by kind, start/stop presence, time range and empty messages.
WITH cur AS (
  SELECT * FROM telemetry
  QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY landed_ms DESC) = 1
), m AS (
  SELECT sessionid, type, time, data,
    TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(list_filter(data, lambda r: r.id = 'g01opete')[1].v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                        THEN CAST(trim(list_filter(data, lambda r: r.id = 'g01opete')[1].v) AS DOUBLE) END) AS BIGINT) AS te
  FROM cur WHERE sessionid IS NOT NULL
)
SELECT sessionid,
  count(*) FILTER (WHERE type = 'electrical') AS electrical,
  count(*) FILTER (WHERE type = 'environmental') AS environmental,
  count(*) FILTER (WHERE type IS NULL OR type NOT IN ('electrical', 'environmental', 'operation')) AS other_type,
  bool_or(coalesce(te = 0, false)) AS has_start,
  bool_or(coalesce(te <> 0, false)) AS has_stop,
  min(time) AS first_time, max(time) AS last_time,
  count(*) FILTER (WHERE data IS NULL OR len(data) = 0) AS empty
FROM m GROUP BY sessionid
