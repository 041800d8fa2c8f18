-- Electrical rows with all six values, features in prediction order (f before s).
WITH cur AS (
  SELECT * FROM telemetry
  QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY landed_ms DESC) = 1
), f AS (
  SELECT msgid,
    trim(list_filter(data, lambda r: r.id = 'g01eleia')[1].v) AS a,
    trim(list_filter(data, lambda r: r.id = 'g01eleib')[1].v) AS b,
    trim(list_filter(data, lambda r: r.id = 'g01eleic')[1].v) AS c,
    trim(list_filter(data, lambda r: r.id = 'g01elevab')[1].v) AS vab,
    trim(list_filter(data, lambda r: r.id = 'g01eles')[1].v) AS s,
    trim(list_filter(data, lambda r: r.id = 'g01elef')[1].v) AS f
  FROM cur
), n AS (
  SELECT msgid AS id,
    CASE WHEN regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(a AS DOUBLE) END AS g01eleia,
    CASE WHEN regexp_full_match(b, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(b AS DOUBLE) END AS g01eleib,
    CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(c AS DOUBLE) END AS g01eleic,
    CASE WHEN regexp_full_match(vab, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(vab AS DOUBLE) END AS g01elevab,
    CASE WHEN regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(s AS DOUBLE) END AS g01eles,
    CASE WHEN regexp_full_match(f, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(f AS DOUBLE) END AS g01elef
  FROM f
)
SELECT id, g01eleia, g01eleib, g01eleic, g01elevab, g01eles, g01elef,
       [g01eleia, g01eleib, g01eleic, g01elevab, g01elef, g01eles] AS features
FROM n
WHERE g01eleia IS NOT NULL AND g01eleib IS NOT NULL AND g01eleic IS NOT NULL
  AND g01elevab IS NOT NULL AND g01eles IS NOT NULL AND g01elef IS NOT NULL
