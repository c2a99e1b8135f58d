-- uses: solar_readings
WITH quarters AS (
    SELECT
        system_id,
        time_bucket(INTERVAL 15 MINUTES, measured_at) AS quarter_start,
        avg(greatest(ac_power_kw, 0)) * 0.25 AS kwh,
        max(greatest(ac_power_kw, 0)) AS peak_kw
    FROM solar_readings
    WHERE ac_power_kw IS NOT NULL
    GROUP BY ALL
)
SELECT
    system_id,
    date_trunc('hour', quarter_start) AS hour_start,
    count(*)::INT AS n_quarters,
    sum(kwh) AS energy_kwh,
    max(peak_kw) AS peak_power_kw
FROM quarters
GROUP BY ALL
