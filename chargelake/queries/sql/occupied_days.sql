-- Each session cut at UTC midnights into pieces of positive length.
-- uses: session_spans
SELECT
    site,
    station_id,
    midnight::DATE AS usage_dt,
    greatest(first_reading_ts, midnight) AS from_ts,
    least(session_end_ts, midnight + INTERVAL 1 DAY) AS to_ts
FROM (
    SELECT *, unnest(generate_series(first_reading_ts::DATE::TIMESTAMP, session_end_ts, INTERVAL 1 DAY)) AS midnight
    FROM session_spans
)
WHERE from_ts < to_ts
