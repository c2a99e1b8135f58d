WITH numbered AS (
    SELECT *, [
        CASE
            WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(text AS DOUBLE))
                THEN try_cast(text AS DOUBLE)
        END
        FOR text IN [dc_capacity_kw, tilt_deg]
    ] AS numbers
    FROM pv_systems
), spans AS (
    SELECT
        system_id,
        make_timestamp(epoch_us(min(measured_at))) AS first_measured_at,
        make_timestamp(epoch_us(max(measured_at))) AS last_measured_at
    FROM pv_readings
    GROUP BY ALL
)
SELECT
    system_id,
    nullif(trim(system_name, ' '), '') AS system_name,
    lower(nullif(trim(site, ' '), '')) AS site,
    CASE WHEN numbers[1] > 0 THEN numbers[1] END AS dc_capacity_kw,
    numbers[2] AS tilt_deg,
    CASE
        WHEN regexp_full_match(installed_on, ' *\d{4}-\d\d-\d\d *') AND installed_on NOT LIKE '%0000%'
            THEN try_cast(installed_on AS DATE)
    END AS installed_on,
    first_measured_at,
    last_measured_at
FROM numbered LEFT JOIN spans USING (system_id)
