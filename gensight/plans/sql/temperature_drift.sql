-- Per run: how far water temperature rose above the device's usual value in the same minute of a run.
WITH readings AS (
@explode_readings@
), r AS (
  SELECT *, TRY_CAST(regexp_extract(sessionid, '-([0-9]+)-[^-]*$', 1) AS BIGINT) AS begin_ms
  FROM readings WHERE sensor = 'g01envtw' AND value IS NOT NULL AND rpi IS NOT NULL AND time IS NOT NULL
), x AS (
  SELECT *, value - avg(value) OVER (PARTITION BY rpi, (time - begin_ms) // 60000) - 1 AS x FROM r WHERE begin_ms <= time
), s AS (
  SELECT *, sum(x) OVER w AS total FROM x WINDOW w AS (PARTITION BY rpi ORDER BY time, msgid, pos ROWS UNBOUNDED PRECEDING)
), d AS (
  SELECT *, total - least(0, min(total) OVER w) AS drift FROM s
  WINDOW w AS (PARTITION BY rpi ORDER BY time, msgid, pos ROWS UNBOUNDED PRECEDING)
)
SELECT rpi, sessionid, count(*) AS readings, max(time) AS last_time,
  arg_max(drift, (time, msgid, pos)) AS drift, max(drift) AS peak
FROM d GROUP BY rpi, sessionid
