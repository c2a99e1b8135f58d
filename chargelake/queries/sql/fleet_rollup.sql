-- uses: session_summary
SELECT
    ['site_month', 'site', 'month', 'fleet'][grouping(site, month_start) + 1] AS grain,
    site,
    month_start,
    count(*) AS sessions,
    count(*) FILTER (NOT is_idle_session) AS charging_sessions,
    count(DISTINCT station) AS stations,
    sum(energy_kwh) AS energy_kwh,
    avg(duration_min) AS avg_session_min
FROM (
    SELECT *, date_trunc('month', session_dt)::DATE AS month_start, [site, station_id] AS station FROM session_summary
)
GROUP BY CUBE (site, month_start)
HAVING count(*) > 0
