-- uses: session_spans
SELECT
    session_uid,
    site,
    station_id,
    first_reading_ts,
    max(session_end_ts) OVER (
        PARTITION BY site, station_id ORDER BY first_reading_ts, session_uid
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS busy_until,
    epoch(least(busy_until, session_end_ts) - first_reading_ts)::BIGINT AS overlap_s
FROM session_spans
QUALIFY first_reading_ts < busy_until
