-- Active hours and disconnects per owner and ISO week of March 2025.
WITH gen AS (
  SELECT * FROM gensets QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY time DESC NULLS LAST, userid) = 1
), ev AS (
  SELECT rpi, time, g01opete - g01opetb AS ms, 0 AS off FROM (@run_pairs@) WHERE g01opete <> 0 AND g01opete >= g01opetb
  UNION ALL SELECT rpi, time, 0, 1 FROM (@status_log@) WHERE status = 0
), act AS (
  SELECT gen.userid AS user_id, CAST(date_trunc('week', make_timestamp(ev.time * 1000)) AS DATE) AS week_start,
         sum(ev.ms) AS ms, sum(ev.off) AS off
  FROM ev JOIN gen ON gen.msgid = ev.rpi WHERE ev.time >= 1740787200000 AND ev.time < 1743206400000 GROUP BY ALL
), w AS (SELECT CAST(unnest(generate_series(DATE '2025-02-24', DATE '2025-03-24', INTERVAL 7 DAY)) AS DATE) AS week_start
), d AS (
  SELECT o.msgid AS user_id, w.week_start, coalesce(act.ms, 0) AS ms, coalesce(act.off, 0) AS off
  FROM (SELECT DISTINCT msgid FROM owners) AS o CROSS JOIN w
  LEFT JOIN act ON act.user_id = o.msgid AND act.week_start = w.week_start
)
SELECT user_id, week_start, ms / 3600000.0 AS active_hours, CAST(off AS BIGINT) AS disconnects,
  CASE WHEN week_start BETWEEN DATE '2025-03-10' AND DATE '2025-03-17'
       THEN (ms - lag(ms) OVER (PARTITION BY user_id ORDER BY week_start)) / 3600000.0 END AS change_hours
FROM d
