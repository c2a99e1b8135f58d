-- uses: typed_readings
WITH steps AS (
    SELECT
        session_uid,
        max(energy_delivered_kwh) AS kwh,
        lead(max(energy_delivered_kwh)) OVER in_order AS next_kwh,
        lead(reading_ts) OVER in_order AS next_ts
    FROM typed_readings
    WHERE energy_delivered_kwh IS NOT NULL
    GROUP BY session_uid, reading_ts
    WINDOW in_order AS (PARTITION BY session_uid ORDER BY reading_ts)
)
SELECT
    session_uid,
    count(*) FILTER (next_kwh < kwh) AS n_resets,
    min(next_ts) FILTER (next_kwh < kwh) AS first_reset_ts,
    max(kwh) AS reported_kwh,
    sum(kwh) FILTER (next_kwh < kwh OR next_kwh IS NULL) AS recovered_kwh
FROM steps
GROUP BY ALL
HAVING n_resets > 0
