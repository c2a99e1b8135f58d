-- Every bronze row with its times and measures parsed; null where invalid.
WITH split AS (
    SELECT
        *,
        regexp_extract(
            reading_ts_raw,
            '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(Z|([+-])(\d\d)(?::?([0-5]\d))?)?$',
            ['wall', 'zone', 'sign', 'hours', 'minutes']
        ) AS part,
        CASE WHEN part['wall'] NOT LIKE '0000%' THEN try_cast(part['wall'] AS TIMESTAMP) END AS wall_ts,
        coalesce(try_cast(part['hours'] AS INT), 0) * 60 + coalesce(try_cast(part['minutes'] AS INT), 0) AS offset_min
    FROM meter_readings
)
SELECT
    site || ':' || session_id || ':' || split.session_start_ts AS session_uid,
    site,
    session_id AS station_id,
    split.session_start_ts AS start_text,
    CASE
        WHEN regexp_full_match(start_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}')
            AND start_text NOT LIKE '0000%'
            THEN try_cast(start_text AS TIMESTAMP)
    END AS start_ts,
    reading_ts_raw,
    wall_ts IS NOT NULL AND part['zone'] = '' AS lacks_offset,
    CASE
        WHEN part['zone'] <> '' AND offset_min <= 18 * 60
            THEN wall_ts - to_minutes(CASE WHEN part['sign'] = '-' THEN -offset_min ELSE offset_min END)
    END AS reading_ts,
    session_dt,
    charging_state,
    [charging_current_a, actual_pilot_a, voltage_v, energy_delivered_kwh, power_kw] AS texts,
    [
        CASE
            WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(text AS DOUBLE))
                THEN try_cast(text AS DOUBLE)
        END
        FOR text IN [charging_current_a, actual_pilot_a, voltage_v, energy_delivered_kwh, power_kw]
    ] AS numbers
FROM split
