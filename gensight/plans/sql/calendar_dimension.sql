-- Calendar rows for the 100 days after 2020-04-01 with ISO week, holidays and season.
WITH d AS (
  SELECT CAST(DATE '2020-04-01' + INTERVAL (i) DAY AS DATE) AS date FROM range(1, 101) t(i)
), h AS (
  SELECT day, string_agg(DISTINCT holiday, ', ' ORDER BY holiday) AS holiday FROM holiday_days GROUP BY day
)
SELECT CAST(date - DATE '1970-01-01' AS INTEGER) AS date_id, strftime(date, '%Y-%m-%d') AS date_name,
       CAST(day(date) AS SMALLINT) AS day, h.holiday, CAST(weekofyear(date) AS SMALLINT) AS week,
       CAST(month(date) AS SMALLINT) AS month, ms.season, CAST(quarter(date) AS SMALLINT) AS quarter,
       CAST(CASE WHEN month(date) <= 6 THEN 1 ELSE 2 END AS SMALLINT) AS hal_year,
       CAST(year(date) AS SMALLINT) AS year
FROM d LEFT JOIN h ON h.day = d.date LEFT JOIN month_seasons ms ON ms.month = month(d.date)
