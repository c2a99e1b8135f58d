-- uses: typed_readings
SELECT session_uid, session_start_ts, reading_ts FROM typed_readings
