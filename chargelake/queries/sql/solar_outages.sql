-- uses: solar_readings
WITH sunny AS (
    SELECT
        *,
        lag(ac_power_kw) OVER in_order <= 0
            AND measured_at <= lag(measured_at) OVER in_order + INTERVAL 60 MINUTES AS follows_down_row
    FROM solar_readings
    WHERE ac_power_kw IS NOT NULL AND irradiance_w_m2 >= 200
    WINDOW in_order AS (PARTITION BY system_id ORDER BY measured_at)
), down AS (
    SELECT
        *,
        max(measured_at) FILTER (follows_down_row IS NOT TRUE) OVER (PARTITION BY system_id ORDER BY measured_at)
            AS started_at
    FROM sunny
    WHERE ac_power_kw <= 0
)
SELECT
    system_id, started_at, max(measured_at) AS ended_at, count(*) AS n_readings,
    avg(irradiance_w_m2) AS avg_irradiance_w_m2
FROM down
GROUP BY ALL
