-- uses: solar_performance_ratio
WITH rated AS (
    SELECT
        system_id,
        month_start,
        performance_ratio,
        median(performance_ratio) OVER (PARTITION BY month_start) AS fleet_median,
        performance_ratio < 0.8 * fleet_median AS is_under
    FROM solar_performance_ratio
)
SELECT *, (count(*) FILTER (is_under) OVER (PARTITION BY system_id))::INT AS months_under
FROM rated
QUALIFY months_under > 0
