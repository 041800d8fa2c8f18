-- Rows and newest time that one refresh over March 2025 gives each analytic table.
SELECT 'analyticoperation' AS table_name, count(*) AS rows, max(time) AS last_time FROM (@run_durations@)
UNION ALL SELECT 'detectfalse', count(*), max(time) FROM (@detect_faults@)
UNION ALL SELECT 'ml', count(*), NULL FROM (@pivot_readings@)
UNION ALL SELECT 'feature', count(*), NULL FROM (@session_features@)
UNION ALL SELECT 'analyticuser', count(*), max(time) FROM (@user_report@)
UNION ALL SELECT 'analyticcity', count(*), max(time) FROM (@city_report@)
UNION ALL SELECT 'analyticadmin', count(*), max(time) FROM (@fleet_report@)
