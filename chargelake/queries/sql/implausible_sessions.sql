-- uses: silver_sessions, session_summary
SELECT session_uid, s.site, s.station_id, s.session_dt, energy_delivered_kwh, duration_hr
FROM silver_sessions AS s JOIN session_summary USING (session_uid)
WHERE energy_delivered_kwh > 200 AND duration_hr <= 4
