-- uses: power_instants
WITH held AS (
    SELECT
        *,
        lead(reading_ts) OVER (PARTITION BY session_uid ORDER BY reading_ts) AS until_ts,
        epoch(until_ts - reading_ts) AS held_s
    FROM power_instants
)
SELECT
    session_uid,
    epoch(max(reading_ts) - min(reading_ts))::BIGINT AS observed_s,
    coalesce(sum(held_s) FILTER (power_kw > 0.1), 0)::BIGINT AS charging_s,
    coalesce(epoch(max(reading_ts) - max(until_ts) FILTER (power_kw > 0.1))::BIGINT, observed_s) AS overstay_s,
    sum(greatest(power_kw, 0) * held_s) / observed_s AS weighted_power_kw
FROM held
GROUP BY session_uid
