-- uses: session_spans, station_history
SELECT
    session_uid, s.site, s.station_id, first_reading_ts, peak_current_a,
    change_id, max_current_a, firmware, station_status,
    peak_current_a > max_current_a AS over_rating
FROM session_spans AS s
LEFT JOIN station_history AS h
    ON h.site = s.site AND h.station_id = s.station_id
    AND valid_from <= first_reading_ts AND first_reading_ts < coalesce(valid_to, 'infinity')
