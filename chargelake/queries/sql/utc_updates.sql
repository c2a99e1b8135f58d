SELECT * REPLACE (
    make_timestamp(epoch_us(connected_at)) AS connected_at,
    make_timestamp(epoch_us(disconnected_at)) AS disconnected_at,
    make_timestamp(epoch_us(updated_at)) AS updated_at
)
FROM session_updates
