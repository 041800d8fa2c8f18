-- Largest deviation of a phase current from the three-phase mean, over the mean.
WITH cur AS (
  SELECT * FROM telemetry
  QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY landed_ms DESC) = 1
), f AS (
  SELECT msgid, rpi, time,
    trim(list_filter(data, lambda r: r.id = 'g01eleia')[1].v) AS a,
    trim(list_filter(data, lambda r: r.id = 'g01eleib')[1].v) AS b,
    trim(list_filter(data, lambda r: r.id = 'g01eleic')[1].v) AS c
  FROM cur
), n AS (
  SELECT msgid, rpi, time,
    CASE WHEN regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(a AS DOUBLE) END AS ia,
    CASE WHEN regexp_full_match(b, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(b AS DOUBLE) END AS ib,
    CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(c AS DOUBLE) END AS ic
  FROM f
), m AS (
  SELECT *, (ia + ib + ic) / 3.0 AS mean_current FROM n
  WHERE ia IS NOT NULL AND ib IS NOT NULL AND ic IS NOT NULL
)
SELECT msgid AS id, rpi, time, mean_current,
       greatest(abs(ia - mean_current), abs(ib - mean_current), abs(ic - mean_current)) / mean_current AS imbalance
FROM m WHERE mean_current > 0
