-- uses: occupied_days
WITH pieces AS (
    SELECT *, max(to_ts) OVER (
        PARTITION BY site, station_id, usage_dt ORDER BY from_ts, to_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS covered_until
    FROM occupied_days
)
SELECT
    site,
    station_id,
    usage_dt,
    count(*) AS sessions,
    sum(greatest(epoch(to_ts - greatest(from_ts, covered_until)), 0))::BIGINT AS occupied_s,
    occupied_s / 86400 AS utilization
FROM pieces
GROUP BY site, station_id, usage_dt
