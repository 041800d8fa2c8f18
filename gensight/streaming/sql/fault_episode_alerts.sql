-- Fault episodes of all message writes that closed before the last write landed.
WITH e AS (
  SELECT msgid, rpi, time, landed_ms, unnest(data) AS e, unnest(generate_series(1, len(data))) AS pos
  FROM telemetry WHERE rpi IS NOT NULL AND landed_ms <= time + 600000 AND len(data) > 0
), v AS (
  SELECT msgid, rpi, time, pos, e.id AS sensor,
    CASE WHEN regexp_full_match(trim(e.v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(e.v) AS DOUBLE) END AS value
  FROM e
), bad AS (
  SELECT v.* FROM v JOIN sensor_limits l ON l.sensor = v.sensor WHERE v.value < l.lo OR v.value > l.hi
), s AS (
  SELECT *, coalesce(time - lag(time) OVER (PARTITION BY rpi, sensor ORDER BY time) > 60000, true) AS starts FROM bad
), i AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY rpi, sensor ORDER BY time, starts DESC ROWS UNBOUNDED PRECEDING) AS n FROM s
), g AS (
  SELECT * FROM gensets QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY time DESC NULLS LAST, userid) = 1
), o AS (
  SELECT rpi AS generator_id, sensor, min(time) AS start_time, max(time) AS end_time, count(DISTINCT (msgid, pos)) AS faults,
         min(value) AS min_value, max(value) AS max_value
  FROM i GROUP BY rpi, sensor, n
)
SELECT o.*, g.userid AS user_id FROM o LEFT JOIN g ON g.msgid = o.generator_id
WHERE o.end_time + 660000 < (SELECT max(landed_ms) FROM telemetry)
