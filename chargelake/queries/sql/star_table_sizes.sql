-- uses: typed_readings, solar_readings, station_history, pv_system_dimension, newest_updates
-- uses: solar_hourly_production, latest_prices, prosumer_offset
SELECT 'dim_station' AS table_name, count(*) AS n_rows, 9 AS n_columns FROM station_history
UNION ALL SELECT 'dim_solar_system', count(*), 8 FROM pv_system_dimension
UNION ALL SELECT 'dim_date', coalesce(max(day) - min(day) + 1, 0), 9
    FROM (SELECT session_dt AS day FROM typed_readings UNION SELECT measured_dt FROM solar_readings)
UNION ALL SELECT 'fact_session', count(*), 10 FROM newest_updates
UNION ALL SELECT 'fact_solar_hour', count(*), 5 FROM solar_hourly_production
UNION ALL SELECT 'fact_grid_price', count(*), 4 FROM latest_prices
UNION ALL SELECT 'mart_prosumer_offset', count(*), 9 FROM prosumer_offset
