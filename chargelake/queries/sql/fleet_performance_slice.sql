-- uses: session_summary
SELECT
    session_dt,
    count(*) AS sessions,
    count(*) FILTER (NOT is_idle_session) AS charging_sessions,
    count(DISTINCT (site, station_id)) AS active_stations,
    sum(energy_kwh) AS energy_kwh
FROM session_summary
WHERE site IN ('heron_campus', 'loom_office') AND session_dt BETWEEN '2024-02-01' AND '2024-02-29'
GROUP BY ALL
