-- uses: daily_site_energy
WITH calendar AS (
    SELECT site, unnest(generate_series(min(session_dt), max(session_dt), INTERVAL 1 DAY))::DATE AS session_dt
    FROM daily_site_energy
    GROUP BY site
), filled AS (
    SELECT site, session_dt, coalesce(sessions, 0) AS sessions, coalesce(total_energy_kwh, 0) AS energy_kwh
    FROM calendar LEFT JOIN daily_site_energy USING (site, session_dt)
)
SELECT
    *,
    avg(energy_kwh) OVER (by_date ROWS 6 PRECEDING) AS avg_7d_kwh,
    lag(energy_kwh, 7) OVER by_date AS week_before_kwh,
    sum(energy_kwh) OVER by_date AS running_kwh
FROM filled
WINDOW by_date AS (PARTITION BY site ORDER BY session_dt)
