-- uses: typed_readings
WITH latest (source_name, latest_us) AS (
    SELECT 'meter_readings', epoch_us(max(reading_ts)) FROM typed_readings
    UNION ALL SELECT 'session_files', epoch_us(max(modified_at)) FROM session_files
    UNION ALL SELECT 'session_updates', epoch_us(max(updated_at)) FROM session_updates
    UNION ALL SELECT 'pv_readings', epoch_us(max(measured_at)) FROM pv_readings
    UNION ALL SELECT 'grid_prices', epoch_us(max(published_at)) FROM grid_prices
)
SELECT
    source_name,
    make_timestamp(latest_us) AS latest_at,
    (epoch_us(TIMESTAMP '2024-04-09') - latest_us) / 3600e6 AS age_hours,
    CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 168 THEN 'warn' ELSE 'error' END AS freshness
FROM latest
