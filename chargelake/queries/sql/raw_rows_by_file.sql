-- uses: file_lines, session_file_catalog
SELECT
    file_path,
    nullif(split_part(line, ',', 1), '') AS reading_ts_raw,
    nullif(split_part(line, ',', 2), '') AS charging_current_a,
    nullif(split_part(line, ',', 3), '') AS actual_pilot_a,
    nullif(split_part(line, ',', 4), '') AS voltage_v,
    nullif(split_part(line, ',', 5), '') AS charging_state,
    nullif(split_part(line, ',', 6), '') AS energy_delivered_kwh,
    nullif(split_part(line, ',', 7), '') AS power_kw
FROM (SELECT file_path, unnest(data_lines) AS line FROM file_lines)
WHERE file_path IN (SELECT file_path FROM session_file_catalog WHERE file_status = 'ok')
