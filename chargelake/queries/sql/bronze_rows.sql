SELECT
    site, session_id, session_start_ts, session_dt, reading_ts_raw,
    charging_current_a, actual_pilot_a, voltage_v, charging_state, energy_delivered_kwh, power_kw
FROM meter_readings
