-- uses: typed_readings
WITH RECURSIVE remaining AS (
    SELECT site, station_id, voltage_v, 0 AS passes FROM typed_readings WHERE voltage_v IS NOT NULL
    UNION ALL
    SELECT site, station_id, voltage_v, passes + 1
    FROM remaining
    WHERE passes < 5
    WINDOW station AS (PARTITION BY site, station_id)
    QUALIFY abs(voltage_v - avg(voltage_v) OVER station) <= 3 * stddev_pop(voltage_v) OVER station + 1e-6
)
SELECT
    site,
    station_id,
    count(*) FILTER (passes = 0) AS n_values,
    n_values - count(*) FILTER (passes = 5) AS n_outliers,
    avg(voltage_v) FILTER (passes = 5) AS baseline_v,
    min(voltage_v) FILTER (passes = 5) AS low_v,
    max(voltage_v) FILTER (passes = 5) AS high_v
FROM remaining
GROUP BY site, station_id
