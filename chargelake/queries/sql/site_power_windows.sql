-- uses: typed_readings
SELECT
    site,
    window_start,
    count(*) AS n_readings,
    count(*) FILTER (power_kw > 0.1) AS n_drawing,
    avg(power_kw) AS avg_power_kw,
    max(power_kw) AS max_power_kw
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, reading_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM typed_readings
)
GROUP BY ALL
