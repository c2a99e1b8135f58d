-- uses: typed_readings
SELECT
    session_uid,
    site,
    station_id,
    count(excess) AS n_checked,
    count(*) FILTER (excess - 1 > 1e-9) AS n_violations,
    max(excess) AS max_excess_a,
    min(reading_ts) FILTER (excess - 1 > 1e-9) AS first_violation_ts,
    max(reading_ts) FILTER (excess - 1 > 1e-9) AS last_violation_ts
FROM (SELECT *, charging_current_a - actual_pilot_a AS excess FROM typed_readings)
GROUP BY ALL
HAVING n_violations > 0
