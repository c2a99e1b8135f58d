-- uses: session_spans
SELECT * EXCLUDE (first_reading_ts) FROM session_spans
