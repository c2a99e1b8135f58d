-- uses: file_lines
WITH named AS (
    SELECT
        *,
        CASE WHEN contains(file_path, '/') THEN split_part(file_path, '/', 1) END AS site,
        regexp_extract(
            file_path,
            '([A-Za-z0-9_-]+)-(\d{4}-\d\d-\d\d)T(\d\d-\d\d-\d\d)-(\d+)\.csv\.gz$',
            ['station', 'day', 'clock', 'fraction']
        ) AS name,
        CASE WHEN name['day'] NOT LIKE '0000%' THEN try_cast(name['day'] AS DATE) END AS session_dt
    FROM file_lines
)
SELECT
    file_path,
    site,
    CASE WHEN session_dt IS NOT NULL THEN name['station'] END AS session_id,
    CASE
        WHEN session_dt IS NOT NULL
        THEN name['day'] || 'T' || replace(name['clock'], '-', ':') || '.' || name['fraction']
    END AS session_start_ts,
    session_dt,
    len(data_lines) AS n_lines,
    CASE
        WHEN site IS NULL OR NOT ends_with(file_path, '.csv.gz') THEN 'ignored'
        WHEN session_dt IS NULL THEN 'bad_name'
        WHEN header
            <> ',Charging Current (A),Actual Pilot (A),Voltage (V),Charging State,Energy Delivered (kWh),Power (kW)'
            THEN 'bad_header'
        WHEN len(list_filter(data_lines, lambda line: len(string_split(line, ',')) <> 7)) > 0 THEN 'bad_rows'
        ELSE 'ok'
    END AS file_status
FROM named
