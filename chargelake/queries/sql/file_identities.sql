-- uses: session_file_catalog
SELECT file_path, session_id, session_start_ts FROM session_file_catalog
