-- uses: typed_readings
SELECT
    session_uid,
    lag(reading_ts) OVER (PARTITION BY session_uid ORDER BY reading_ts) AS gap_start,
    reading_ts AS gap_end,
    epoch(gap_end - gap_start)::BIGINT AS gap_s,
    site,
    station_id
FROM typed_readings
QUALIFY gap_s > 1800
