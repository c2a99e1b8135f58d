-- uses: daily_site_energy, refreshed_daily_energy
SELECT
    site,
    session_dt,
    CASE WHEN old.sessions IS NULL THEN 'added' WHEN new.sessions IS NULL THEN 'removed' ELSE 'restated' END AS outcome,
    old.sessions AS sessions_before,
    new.sessions AS sessions_after,
    old.total_energy_kwh AS energy_before_kwh,
    new.total_energy_kwh AS energy_after_kwh
FROM (FROM daily_site_energy EXCEPT FROM refreshed_daily_energy) AS old
FULL JOIN (FROM refreshed_daily_energy EXCEPT FROM daily_site_energy) AS new USING (site, session_dt)
