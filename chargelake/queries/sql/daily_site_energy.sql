-- For whole numbers, (2a + b) // 2b is a / b with halves rounded up.
-- uses: session_units
SELECT
    site,
    session_dt,
    count(*) AS sessions,
    count(*) FILTER (NOT is_idle_session) AS charging_sessions,
    len(list_distinct(list(station_id))) AS active_stations,
    sign(sum(wh)) * ((abs(sum(wh)) + 5) // 10) / 100 AS total_energy_kwh,
    sign(sum(wh)) * ((2 * abs(sum(wh)) + count(wh)) // (2 * count(wh))) / 1000 AS avg_energy_kwh,
    sum(hundredths_hr) / 100 AS total_plugged_in_hr,
    ((2 * sum(tenths_min) + count(*)) // (2 * count(*))) / 10 AS avg_session_min,
    max(peak_power_kw) AS max_peak_power_kw
FROM session_units
GROUP BY ALL
