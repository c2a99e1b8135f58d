SELECT DISTINCT site || ':' || session_id || ':' || session_start_ts AS session_uid, session_id AS station_id
FROM meter_readings
