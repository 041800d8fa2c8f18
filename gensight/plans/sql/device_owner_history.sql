-- Validity history of each genset's owner, city and specification.
WITH d AS (SELECT DISTINCT * FROM gensets WHERE time IS NOT NULL),
s AS (
  SELECT *, lag({'u': userid, 'c': city, 's': size, 't': type, 'i': insatll})
              OVER (PARTITION BY msgid ORDER BY time, userid NULLS FIRST, city NULLS FIRST, size NULLS FIRST,
                    type NULLS FIRST, insatll NULLS FIRST) AS prev,
         row_number() OVER (PARTITION BY msgid ORDER BY time, userid NULLS FIRST, city NULLS FIRST, size NULLS FIRST,
                    type NULLS FIRST, insatll NULLS FIRST) AS rn
  FROM d
), v AS (
  SELECT * FROM s
  WHERE rn = 1 OR prev IS DISTINCT FROM {'u': userid, 'c': city, 's': size, 't': type, 'i': insatll}
)
SELECT msgid, time AS valid_from,
       lead(time) OVER (PARTITION BY msgid ORDER BY time, userid NULLS FIRST, city NULLS FIRST, size NULLS FIRST,
                        type NULLS FIRST, insatll NULLS FIRST) AS valid_to,
       userid, city, size, type, insatll
FROM v
