-- uses: solar_hourly_production, pv_system_dimension
WITH RECURSIVE yields AS (
    SELECT system_id, site, hour_start::DATE AS day, sum(energy_kwh) / dc_capacity_kw AS yield
    FROM solar_hourly_production JOIN pv_system_dimension USING (system_id)
    WHERE site IS NOT NULL
    GROUP BY system_id, site, day, dc_capacity_kw
    HAVING yield > 0
), fit AS (
    SELECT *, 1::DOUBLE AS factor, 0 AS passes FROM yields
    UNION ALL
    SELECT system_id, site, day, yield, sum(yield) OVER system / sum(weather) OVER system, passes + 1
    FROM (
        SELECT *, sum(yield) OVER site_day / sum(factor) OVER site_day AS weather
        FROM fit
        WHERE passes < 10
        WINDOW site_day AS (PARTITION BY site, day)
    )
    WINDOW system AS (PARTITION BY system_id)
)
SELECT system_id, site, count(*)::INT AS n_days, max(factor) / avg(max(factor)) OVER (PARTITION BY site) AS peer_factor
FROM fit
WHERE passes = 10
GROUP BY system_id, site
