-- A value is moved 1e-9 away from zero first, so that noise cannot pull it off a half.
-- uses: silver_sessions, idle_flags
SELECT
    session_uid, site, station_id, session_start_ts, session_end_ts, session_dt, n_readings,
    floor((s.duration_min + 1e-9) * 10 + 0.5) / 10 AS duration_min,
    floor((s.duration_min / 60 + 1e-9) * 100 + 0.5) / 100 AS duration_hr,
    sign(s.energy_delivered_kwh) * floor((abs(s.energy_delivered_kwh) + 1e-9) * 1000 + 0.5) / 1000 AS energy_kwh,
    sign(s.peak_power_kw) * floor((abs(s.peak_power_kw) + 1e-9) * 100 + 0.5) / 100 AS peak_power_kw,
    sign(s.avg_power_kw) * floor((abs(s.avg_power_kw) + 1e-9) * 100 + 0.5) / 100 AS avg_power_kw,
    sign(s.peak_current_a) * floor((abs(s.peak_current_a) + 1e-9) * 10 + 0.5) / 10 AS peak_current_a,
    is_idle_session
FROM silver_sessions AS s JOIN idle_flags USING (session_uid)
