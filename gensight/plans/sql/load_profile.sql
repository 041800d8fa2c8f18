-- Hours and energy per device and band of its rated power.
WITH p AS (
@pivot_readings@
), m AS (
  SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY landed_ms DESC) = 1
), r AS (
  SELECT m.rpi, m.sessionid, m.time, p.id, sqrt(3) * g01elevab * ((g01eleia + g01eleib + g01eleic) / 3) / 1000 AS power
  FROM p JOIN m ON m.msgid = p.id
  WHERE g01elevab >= 0 AND g01eleia >= 0 AND g01eleib >= 0 AND g01eleic >= 0
    AND m.rpi IS NOT NULL AND m.sessionid IS NOT NULL AND m.time IS NOT NULL
), n AS (
  SELECT *, lead(time) OVER (PARTITION BY rpi, sessionid ORDER BY time, id) - time AS ms FROM r
), t AS (
  SELECT rpi, power, least(ms, 60000) / 3600000.0 AS hours FROM n WHERE ms IS NOT NULL
), g AS (
  SELECT msgid, size FROM gensets
  QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY time DESC NULLS LAST, size DESC NULLS LAST) = 1
)
SELECT t.rpi, CAST(CASE WHEN g.size > 0 THEN least(floor(100 * power / g.size / 10) * 10, 200) END AS INTEGER) AS band,
  g.size AS rated_kva, sum(hours) AS hours, sum(power * hours) AS energy_kvah
FROM t LEFT JOIN g ON g.msgid = t.rpi WHERE hours > 0 GROUP BY ALL
