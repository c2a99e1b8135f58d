SELECT 'dev' AS target, * FROM (${mart_totals})
UNION ALL
(WITH meter_readings AS (${landed_rows}) SELECT 'ci', * FROM (${mart_totals}))
