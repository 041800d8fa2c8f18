-- Per device: writes, messages, repeated message ids and ids rewritten with other content.
WITH m AS (
  SELECT rpi, msgid, count(*) AS w,
         count(DISTINCT {'s': sessionid, 't': time, 'y': type, 'd': data}) AS v
  FROM telemetry GROUP BY rpi, msgid
)
SELECT rpi, sum(w) AS writes, count(*) AS messages,
       count(*) FILTER (WHERE w > 1) AS repeated, count(*) FILTER (WHERE v > 1) AS changed
FROM m GROUP BY rpi
