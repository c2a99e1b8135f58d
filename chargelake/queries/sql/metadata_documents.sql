WITH documents AS (
    SELECT doc_id, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN try_cast(payload AS JSON) END AS doc
    FROM session_metadata
), fields AS (
    SELECT
        *,
        [
            regexp_extract(
                text,
                '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:Z|([+-])(\d\d)(?::?([0-5]\d))?)$',
                ['wall', 'sign', 'hours', 'minutes']
            )
            FOR text IN json_extract_string(doc, ['connectionTime', 'disconnectTime', 'doneChargingTime'])
        ] AS time_parts,
        json_extract_string(doc, ['$.userInputs[#-1].kwhRequested', '$.userInputs[#-1].minutesAvailable']) AS inputs
    FROM documents
), parsed AS (
    SELECT
        *,
        [
            CASE
                WHEN part.wall NOT LIKE '0000%' AND part.hours || part.minutes <= '1800'
                    THEN try_cast(part.wall AS TIMESTAMP)
                        - to_hours((part.sign || '0' || part.hours)::INT)
                        - to_minutes((part.sign || '0' || part.minutes)::INT)
            END
            FOR part IN time_parts
        ] AS times,
        [
            CASE
                WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND isfinite(try_cast(text AS DOUBLE))
                    THEN try_cast(text AS DOUBLE)
            END
            FOR text IN inputs
        ] AS numbers
    FROM fields
)
SELECT
    doc_id,
    doc IS NOT NULL AS is_valid,
    CASE WHEN json_type(doc, 'sessionUid') = 'VARCHAR' THEN doc ->> 'sessionUid' END AS session_uid,
    CASE WHEN json_type(doc, 'spaceId') = 'VARCHAR' THEN doc ->> 'spaceId' END AS space_id,
    times[1] AS connected_at,
    times[2] AS disconnected_at,
    times[3] AS done_charging_at,
    CASE WHEN doc IS NOT NULL THEN coalesce(json_array_length(doc, 'userInputs'), 0) END::INT AS n_inputs,
    numbers[1] AS kwh_requested,
    numbers[2] AS minutes_available
FROM parsed
