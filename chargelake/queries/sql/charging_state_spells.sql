-- DuckDB upper-cases letter by letter, so the one common expansion is spelled out.
-- uses: typed_readings
WITH instants AS (
    SELECT session_uid, reading_ts, min(upper(replace(trim(charging_state, ' '), 'ß', 'ss'))) AS state
    FROM typed_readings
    WHERE trim(charging_state, ' ') <> ''
    GROUP BY ALL
), islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY session_uid ORDER BY reading_ts)
            - row_number() OVER (PARTITION BY session_uid, state ORDER BY reading_ts) AS island
    FROM instants
)
SELECT
    session_uid,
    (row_number() OVER in_order)::INT AS spell_no,
    state AS charging_state,
    min(reading_ts) AS started_at,
    coalesce(lead(min(reading_ts)) OVER in_order, max(reading_ts)) AS ended_at,
    count(*) AS n_instants
FROM islands
GROUP BY session_uid, state, island
WINDOW in_order AS (PARTITION BY session_uid ORDER BY min(reading_ts))
