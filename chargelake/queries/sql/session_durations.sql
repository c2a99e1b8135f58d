-- uses: silver_sessions
SELECT session_uid, duration_min FROM silver_sessions
