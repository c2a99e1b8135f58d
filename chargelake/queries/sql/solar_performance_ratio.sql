-- uses: solar_readings, pv_system_dimension
SELECT
    system_id,
    date_trunc('month', measured_at)::DATE AS month_start,
    count(*) AS n_readings,
    avg(greatest(ac_power_kw, 0)) AS actual_kw,
    avg(dc_capacity_kw * irradiance_w_m2 / 1000) AS expected_kw,
    actual_kw / expected_kw AS performance_ratio
FROM solar_readings JOIN pv_system_dimension USING (system_id)
WHERE ac_power_kw IS NOT NULL AND irradiance_w_m2 > 0 AND dc_capacity_kw IS NOT NULL
GROUP BY system_id, month_start
