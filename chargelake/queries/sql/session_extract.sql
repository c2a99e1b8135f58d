-- uses: session_summary
SELECT * EXCLUDE (session_end_ts, n_readings, peak_current_a) FROM session_summary
