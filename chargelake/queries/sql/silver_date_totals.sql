-- uses: typed_readings, silver_sessions
SELECT session_dt, n_readings, coalesce(n_sessions, 0) AS n_sessions, energy_kwh
FROM (SELECT session_dt, count(*) AS n_readings FROM typed_readings GROUP BY ALL)
LEFT JOIN (
    SELECT session_dt, count(*) AS n_sessions, sum(energy_delivered_kwh) AS energy_kwh FROM silver_sessions GROUP BY ALL
) USING (session_dt)
