WITH versions AS (
    SELECT *, make_timestamp(epoch_us(updated_at)) AS valid_from
    FROM station_changes
    WHERE updated_at IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY site, station_id, updated_at)
)
SELECT
    site,
    station_id,
    valid_from,
    lead(valid_from) OVER (PARTITION BY site, station_id ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current,
    change_id,
    max_current_a,
    firmware,
    station_status
FROM versions
