-- uses: distinct_messages
SELECT
    site,
    date_trunc('hour', event_ts) AS hour_start,
    message_type,
    count(*) AS n_messages,
    count(*) FILTER (received_at > event_ts + INTERVAL 600 SECONDS) AS n_late,
    max(epoch_us(received_at) - epoch_us(event_ts)) / 1e6 AS max_delay_s
FROM distinct_messages
WHERE event_ts IS NOT NULL
GROUP BY ALL
