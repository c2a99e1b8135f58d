-- uses: session_file_catalog
SELECT file_path, site, session_dt FROM session_file_catalog
