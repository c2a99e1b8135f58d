-- uses: typed_readings
WITH instants AS (
    SELECT
        session_uid,
        count(*) AS n_rows,
        count(DISTINCT (charging_current_a, actual_pilot_a, voltage_v, energy_delivered_kwh, power_kw, charging_state))
            AS n_different
    FROM typed_readings
    GROUP BY session_uid, reading_ts
)
SELECT
    session_uid,
    sum(n_rows)::BIGINT AS n_readings,
    count(*) AS n_instants,
    (sum(n_rows) - sum(n_different))::BIGINT AS exact_repeats,
    count(*) FILTER (n_different > 1) AS conflicting_instants
FROM instants
GROUP BY ALL
HAVING max(n_rows) > 1
