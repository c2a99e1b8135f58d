-- uses: daily_site_energy
SELECT
    sum((total_energy_kwh * 100)::HUGEINT) / 100 AS total_kwh,
    sum(sessions)::BIGINT AS total_sessions,
    sum(charging_sessions)::BIGINT AS charging_sessions,
    max(active_stations) AS stations,
    ((2 * sum((avg_session_min * 10)::HUGEINT) + 10 * count(*)) // (20 * count(*)))::DOUBLE AS avg_session_min
FROM daily_site_energy
