-- uses: parsed_rows
SELECT
    site,
    station_id AS session_id,
    start_text AS session_start_ts,
    CASE
        WHEN start_ts IS NULL THEN 'bad_start'
        WHEN coalesce(reading_ts_raw, '') = '' THEN 'missing_time'
        WHEN lacks_offset THEN 'no_offset'
        ELSE 'bad_time'
    END AS problem,
    count(*) AS n_rows
FROM parsed_rows
WHERE start_ts IS NULL OR reading_ts IS NULL
GROUP BY ALL
