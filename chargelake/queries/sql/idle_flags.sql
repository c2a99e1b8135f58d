-- uses: silver_sessions
SELECT session_uid, energy_delivered_kwh, (energy_delivered_kwh > 0.01) IS NOT TRUE AS is_idle_session
FROM silver_sessions
