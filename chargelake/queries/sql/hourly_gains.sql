-- uses: typed_readings
WITH levels AS (
    SELECT DISTINCT
        session_uid,
        site,
        date_trunc('hour', reading_ts) AS hour_start,
        greatest(max(energy_delivered_kwh) OVER (PARTITION BY session_uid ORDER BY hour_start), 0) AS level
    FROM typed_readings
    WHERE energy_delivered_kwh IS NOT NULL
)
SELECT *, level - lag(level, 1, 0) OVER (PARTITION BY session_uid ORDER BY hour_start) AS gain FROM levels
