-- uses: typed_readings, silver_sessions
SELECT 'charging_meter_readings' AS table_name, count(*) AS n_rows, 12 AS n_columns FROM typed_readings
UNION ALL
SELECT 'charging_sessions', count(*), 12 FROM silver_sessions
