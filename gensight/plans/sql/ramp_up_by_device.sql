-- Per device: runs, runs reaching 95% of nominal shaft speed, mean and longest ramp-up seconds.
WITH cur AS (
  SELECT * FROM telemetry
  QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY landed_ms DESC) = 1
), s AS (SELECT DISTINCT sessionid FROM cur WHERE sessionid IS NOT NULL),
r AS (
  SELECT sessionid, time, unnest(data) AS e FROM cur
  WHERE sessionid IS NOT NULL AND data IS NOT NULL AND len(data) > 0
), n AS (
  SELECT sessionid, time, e.id AS sensor,
    CASE WHEN regexp_full_match(trim(e.v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(e.v) AS DOUBLE) END AS value
  FROM r
), g AS (
  SELECT sessionid,
    max(value) FILTER (WHERE sensor = 'g01envtw') AS maxtem,
    min(value) FILTER (WHERE sensor = 'g01envtw') AS mintem,
    avg(value) FILTER (WHERE sensor = 'g01envtw') AS avrtem,
    min(time) FILTER (WHERE sensor = 'g01elef' AND value >= 1406) AS ramp
  FROM n GROUP BY sessionid
), feats AS (
  SELECT sha256(to_json([s.sessionid])) AS id, s.sessionid,
    (g.ramp - CASE WHEN regexp_full_match(regexp_extract(s.sessionid, '-([^-]*)-[^-]*$', 1), '[0-9]+')
                   THEN TRY_CAST(regexp_extract(s.sessionid, '-([^-]*)-[^-]*$', 1) AS BIGINT) END) / 1000.0 AS durationstart,
    g.maxtem, g.mintem, g.avrtem
  FROM s LEFT JOIN g USING (sessionid)
), d AS (
  SELECT CASE WHEN regexp_matches(sessionid, '-[^-]*-[^-]*$') THEN regexp_extract(sessionid, '^(.*)-[^-]*-[^-]*$', 1) END AS rpi,
         durationstart FROM feats
)
SELECT rpi, count(*) AS runs, count(durationstart) AS ramped, avg(durationstart) AS mean_ramp_seconds,
       max(durationstart) AS max_ramp_seconds
FROM d WHERE rpi IS NOT NULL GROUP BY rpi
