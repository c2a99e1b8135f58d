-- uses: raw_rows
SELECT * EXCLUDE (reading_ts_raw), reading_ts_raw FROM raw_rows
