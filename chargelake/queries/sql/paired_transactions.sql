-- uses: distinct_messages
WITH earliest AS (
    SELECT *
    FROM distinct_messages
    WHERE transaction_id IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id, message_type ORDER BY event_ts, message_id) = 1
)
SELECT
    transaction_id,
    coalesce(a.site, z.site) AS site,
    coalesce(a.station_id, z.station_id) AS station_id,
    a.event_ts AS started_at,
    z.event_ts AS stopped_at,
    CASE WHEN started_at IS NULL THEN 'no_start' WHEN stopped_at IS NULL THEN 'no_stop' ELSE 'complete' END AS outcome,
    CASE WHEN z.meter_wh >= a.meter_wh THEN (z.meter_wh - a.meter_wh) / 1000 END AS energy_kwh
FROM (FROM earliest WHERE message_type = 'StartTransaction') AS a
FULL JOIN (FROM earliest WHERE message_type = 'StopTransaction') AS z USING (transaction_id)
