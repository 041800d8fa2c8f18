-- Fleet-wide daily statistics per sensor, with unreadable counts.
WITH cur AS (
  SELECT * FROM telemetry
  QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY landed_ms DESC) = 1
), r AS (
  SELECT time, unnest(data) AS e FROM cur WHERE data IS NOT NULL AND len(data) > 0
), n AS (
  SELECT time, e.id AS sensor,
    CASE WHEN regexp_full_match(trim(e.v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(e.v) AS DOUBLE) END AS value
  FROM r WHERE time IS NOT NULL
)
SELECT sensor, CAST(make_timestamp(CAST(floor(time / 86400000.0) AS BIGINT) * 86400000000) AS DATE) AS day,
       count(*) AS readings, count(*) FILTER (WHERE value IS NULL) AS bad,
       avg(value) AS mean, min(value) AS min, max(value) AS max, stddev_samp(value) AS stddev
FROM n GROUP BY ALL
