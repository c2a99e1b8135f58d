-- uses: solar_hourly_production, pv_system_dimension
SELECT
    system_id,
    date_trunc('month', hour_start)::DATE AS month_start,
    count(DISTINCT hour_start::DATE)::INT AS days_reported,
    sum(energy_kwh) AS energy_kwh,
    sum(energy_kwh) / (dc_capacity_kw * 24 * days_reported) AS capacity_factor
FROM solar_hourly_production LEFT JOIN pv_system_dimension USING (system_id)
GROUP BY system_id, month_start, dc_capacity_kw
