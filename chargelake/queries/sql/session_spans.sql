-- uses: typed_readings
SELECT
    session_uid, site, station_id, session_start_ts,
    min(session_dt) AS session_dt,
    min(reading_ts) AS first_reading_ts,
    max(reading_ts) AS session_end_ts,
    epoch(session_end_ts - first_reading_ts) / 60 AS duration_min,
    count(*) AS n_readings,
    max(energy_delivered_kwh) AS energy_delivered_kwh,
    max(power_kw) AS peak_power_kw,
    avg(power_kw) AS avg_power_kw,
    max(charging_current_a) AS peak_current_a
FROM typed_readings
GROUP BY session_uid, site, station_id, session_start_ts
