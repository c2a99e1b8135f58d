-- uses: session_units
SELECT
    station_id,
    count(*) AS sessions,
    sign(sum(wh)) * ((abs(sum(wh)) + 50) // 100) / 10 AS energy_kwh,
    ((2 * sum(tenths_min) + 10 * count(*)) // (20 * count(*)))::DOUBLE AS avg_min
FROM session_units
GROUP BY ALL
