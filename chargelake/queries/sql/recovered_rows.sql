-- uses: file_lines, session_file_catalog
WITH refused AS (
    SELECT file_path, string_split(header, ',') AS names, data_lines
    FROM file_lines JOIN session_file_catalog USING (file_path)
    WHERE file_status = 'bad_header'
), lines AS (
    SELECT
        file_path, names, generate_subscripts(data_lines, 1) AS line_no, string_split(unnest(data_lines), ',') AS fields
    FROM refused
    WHERE names[1] = ''
        AND len(list_distinct(names)) = len(names)
        AND len(list_filter(data_lines, lambda line: len(string_split(line, ',')) <> len(names))) = 0
), known AS (
    SELECT *, [
        'Charging Current (A)', 'Actual Pilot (A)', 'Voltage (V)', 'Charging State',
        'Energy Delivered (kWh)', 'Power (kW)'
    ] AS standard
    FROM lines
)
SELECT
    file_path,
    line_no,
    nullif(fields[1], '') AS reading_ts_raw,
    nullif(fields[list_position(names, standard[1])], '') AS charging_current_a,
    nullif(fields[list_position(names, standard[2])], '') AS actual_pilot_a,
    nullif(fields[list_position(names, standard[3])], '') AS voltage_v,
    nullif(fields[list_position(names, standard[4])], '') AS charging_state,
    nullif(fields[list_position(names, standard[5])], '') AS energy_delivered_kwh,
    nullif(fields[list_position(names, standard[6])], '') AS power_kw,
    nullif(array_to_string(
        [names[i] || '=' || fields[i] FOR i IN range(2, len(names) + 1) IF NOT list_contains(standard, names[i])], ';'
    ), '') AS extra_fields
FROM known
