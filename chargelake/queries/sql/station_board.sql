-- uses: distinct_messages
SELECT
    site,
    station_id,
    first(m.connector_status ORDER BY event_ts DESC, message_id DESC) FILTER (is_status) AS connector_status,
    max(event_ts) FILTER (is_status) AS status_at,
    max(received_at) AS last_seen_at,
    max(received_at) + INTERVAL 336 HOURS < max(max(received_at)) OVER () AS is_silent,
    count(*) FILTER (is_status AND m.connector_status = 'Faulted') AS n_faults
FROM (
    SELECT *, message_type = 'StatusNotification' AND event_ts IS NOT NULL AND connector_status IS NOT NULL AS is_status
    FROM distinct_messages
) AS m
GROUP BY site, station_id
