-- uses: session_file_catalog, raw_rows_by_file
SELECT site, session_id, session_start_ts, session_dt, raw_rows_by_file.* EXCLUDE (file_path)
FROM session_file_catalog JOIN raw_rows_by_file USING (file_path)
