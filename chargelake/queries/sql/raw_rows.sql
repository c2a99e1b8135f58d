-- uses: raw_rows_by_file
SELECT * EXCLUDE (file_path) FROM raw_rows_by_file
