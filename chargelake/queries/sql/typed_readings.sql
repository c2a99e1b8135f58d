-- uses: parsed_rows
SELECT
    session_uid, site, station_id, start_ts AS session_start_ts, reading_ts, session_dt,
    numbers[1] AS charging_current_a, numbers[2] AS actual_pilot_a, numbers[3] AS voltage_v,
    charging_state, numbers[4] AS energy_delivered_kwh, numbers[5] AS power_kw
FROM parsed_rows
WHERE start_ts IS NOT NULL AND reading_ts IS NOT NULL
