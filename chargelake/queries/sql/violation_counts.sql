-- uses: timestamp_problems, implausible_sessions, key_violations, orphan_keys
WITH found (test_name, n) AS (
    SELECT 'valid_times', n_rows FROM timestamp_problems
    UNION ALL SELECT 'plausible_energy', 1 FROM implausible_sessions
    UNION ALL SELECT table_name || '_key_' || test_name, if(test_name = 'unique', 1, n_rows) FROM key_violations
    UNION ALL SELECT test_name, 1 FROM orphan_keys
    UNION ALL SELECT unnest([
        'valid_times', 'plausible_energy',
        'charging_sessions_key_unique', 'charging_sessions_key_not_null',
        'session_metadata_key_unique', 'session_metadata_key_not_null',
        'reading_site', 'reading_station', 'update_session', 'solar_system'
    ]), 0
)
SELECT test_name, sum(n)::BIGINT AS n_violations, sum(n) = 0 AS passed FROM found GROUP BY test_name
