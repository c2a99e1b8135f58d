-- uses: parsed_rows
WITH cells AS (
    SELECT
        site,
        unnest(['charging_current_a', 'actual_pilot_a', 'voltage_v', 'energy_delivered_kwh', 'power_kw'])
            AS measure_name,
        coalesce(trim(unnest(texts), ' '), '') AS text,
        unnest(numbers) AS number
    FROM parsed_rows
)
SELECT
    site,
    measure_name,
    count(*) FILTER (text = '') AS n_missing,
    count(number) AS n_numeric,
    count(*) FILTER (text <> '' AND number IS NULL) AS n_junk,
    min(number) AS min_value,
    max(number) AS max_value
FROM cells
GROUP BY ALL
