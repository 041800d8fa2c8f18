-- One row per reading of each current message, with its numeric value.
WITH cur AS (
  SELECT * FROM telemetry
  QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY landed_ms DESC) = 1
), r AS (
  SELECT msgid, sessionid, rpi, type, time, unnest(data) AS e,
         unnest(generate_series(1, len(data))) AS pos
  FROM cur WHERE data IS NOT NULL AND len(data) > 0
)
SELECT msgid, CAST(pos AS INTEGER) AS pos, sessionid, rpi, type, time, e.id AS sensor, e.v AS v,
       CASE WHEN regexp_full_match(trim(e.v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(e.v) AS DOUBLE) END AS value
FROM r
