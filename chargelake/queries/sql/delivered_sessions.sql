WITH meter_readings AS (${landed_rows}) SELECT * FROM (${silver_sessions})
