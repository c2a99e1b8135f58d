-- uses: parsed_rows
SELECT
    numbers[1] AS charging_current_a, numbers[2] AS actual_pilot_a, numbers[3] AS voltage_v,
    numbers[4] AS energy_delivered_kwh, numbers[5] AS power_kw, charging_state
FROM parsed_rows
