-- uses: distinct_messages
WITH statuses AS (
    SELECT site, station_id, connector_status, date_trunc('second', event_ts) AS since
    FROM distinct_messages
    WHERE message_type = 'StatusNotification' AND event_ts IS NOT NULL AND connector_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site, station_id, since ORDER BY event_ts DESC, message_id DESC) = 1
), spells AS (
    SELECT *, coalesce(
        lead(since) OVER (PARTITION BY site, station_id ORDER BY since),
        (SELECT date_trunc('second', max(received_at)) FROM distinct_messages)
    ) AS until
    FROM statuses
), fault_days AS (
    SELECT *, unnest(range(since::DATE::TIMESTAMP, until, INTERVAL 1 DAY)) AS midnight
    FROM spells
    WHERE connector_status = 'Faulted' AND since < until
)
SELECT
    site,
    station_id,
    midnight::DATE AS fault_dt,
    sum(date_diff('second', greatest(since, midnight), least(until, midnight + INTERVAL 1 DAY)))::BIGINT AS faulted_s,
    1 - faulted_s / 86400 AS uptime
FROM fault_days
GROUP BY site, station_id, midnight
