WITH latest_load AS (
    SELECT * REPLACE (make_timestamp(epoch_us(measured_at)) AS measured_at)
    FROM pv_readings
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY system_id, pv_readings.measured_at)
)
SELECT
    system_id,
    measured_at,
    measured_at::DATE AS measured_dt,
    max(ac_power_kw) FILTER (isfinite(ac_power_kw) AND ac_power_kw > -9999) AS ac_power_kw,
    max(irradiance_w_m2) FILTER (isfinite(irradiance_w_m2) AND irradiance_w_m2 > -9999) AS irradiance_w_m2,
    max(module_temp_c) FILTER (isfinite(module_temp_c) AND module_temp_c > -9999) AS module_temp_c
FROM latest_load
GROUP BY ALL
