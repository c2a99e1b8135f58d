SELECT DISTINCT * REPLACE (
    make_timestamp(epoch_us(event_ts)) AS event_ts, make_timestamp(epoch_us(received_at)) AS received_at
)
FROM charger_messages
