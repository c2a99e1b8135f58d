-- uses: silver_sessions
SELECT 'reading_site' AS test_name, site AS missing_key, count(*) AS n_rows
FROM meter_readings ANTI JOIN charging_sites USING (site)
GROUP BY ALL
UNION ALL
SELECT 'reading_station', m.site || ':' || m.session_id, count(*)
FROM meter_readings AS m ANTI JOIN station_changes AS c ON c.site = m.site AND c.station_id = m.session_id
GROUP BY ALL
UNION ALL
SELECT 'update_session', session_uid, count(*)
FROM session_updates ANTI JOIN silver_sessions USING (session_uid)
WHERE session_uid IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'solar_system', system_id::VARCHAR, count(*)
FROM pv_readings ANTI JOIN pv_systems USING (system_id)
GROUP BY ALL
