-- One row per numeric reading outside its inclusive sensor limits, with device and owner.
WITH cur AS (
  SELECT * FROM telemetry
  QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY landed_ms DESC) = 1
), gen AS (
  SELECT * FROM gensets QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY time DESC NULLS LAST) = 1
), r AS (
  SELECT msgid, rpi, time, unnest(data) AS e, unnest(generate_series(1, len(data))) AS pos
  FROM cur WHERE data IS NOT NULL AND len(data) > 0
), n AS (
  SELECT msgid, rpi, time, CAST(pos AS INTEGER) AS pos, e.id AS sensor, e.v AS v,
    CASE WHEN regexp_full_match(trim(e.v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(e.v) AS DOUBLE) END AS value
  FROM r
), faults AS (
  SELECT sha256(to_json([n.msgid, CAST(n.pos AS VARCHAR)])) AS id, n.msgid, n.pos, n.sensor, n.value,
         gen.userid AS user_id, n.rpi AS generator_id, n.sensor || '=' || n.v AS false_detail, n.time
  FROM n JOIN sensor_limits l ON l.sensor = n.sensor LEFT JOIN gen ON gen.msgid = n.rpi
  WHERE n.value IS NOT NULL AND ((l.lo IS NOT NULL AND n.value < l.lo) OR (l.hi IS NOT NULL AND n.value > l.hi))
)
SELECT * FROM faults
