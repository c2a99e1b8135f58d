-- uses: solar_readings
WITH fitted AS (
    SELECT
        *,
        regr_slope(ac_power_kw, irradiance_w_m2 / 1000) OVER system AS slope,
        regr_intercept(ac_power_kw, irradiance_w_m2 / 1000) OVER system AS intercept
    FROM solar_readings
    WHERE ac_power_kw > 0 AND irradiance_w_m2 >= 50
    WINDOW system AS (PARTITION BY system_id)
)
SELECT
    system_id,
    count(*) AS n_readings,
    max(slope) AS slope_kw,
    max(intercept) AS intercept_kw,
    sqrt(avg(pow(ac_power_kw - intercept - slope * irradiance_w_m2 / 1000, 2))) AS rmse_kw
FROM fitted
GROUP BY system_id
HAVING count(*) >= 10 AND count(DISTINCT irradiance_w_m2) >= 2
