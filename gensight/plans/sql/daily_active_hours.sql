-- Fleet run hours per UTC day with holidays, season and ISO week.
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
),
runs AS (
  SELECT msgid AS id, te - tb AS active_ms, (te - tb) / 3600000.0 AS duration, sessionid, rpi, time
  FROM n WHERE te IS NOT NULL AND te <> 0
)
, d AS (
  SELECT CAST(make_timestamp(CAST(floor(time / 86400000.0) AS BIGINT) * 86400000000) AS DATE) AS day, rpi, duration
  FROM runs WHERE time IS NOT NULL AND duration IS NOT NULL AND duration >= 0
), h AS (
  SELECT day, string_agg(DISTINCT holiday, ', ' ORDER BY holiday) AS holiday FROM holiday_days GROUP BY day
)
SELECT d.day, count(*) AS runs, count(DISTINCT d.rpi) AS devices, sum(d.duration) AS hours,
       any_value(h.holiday) AS holiday, any_value(ms.season) AS season, CAST(weekofyear(d.day) AS INTEGER) AS week
FROM d LEFT JOIN h ON h.day = d.day LEFT JOIN month_seasons ms ON ms.month = month(d.day)
GROUP BY d.day
