-- Each delivered file cut into its header and its data lines.
SELECT file_path, lines[1] AS header, list_filter(lines[2:], lambda line: line <> '') AS data_lines
FROM (SELECT file_path, regexp_split_to_array(file_text, '\r?\n') AS lines FROM session_files)
