-- uses: silver_sessions, metadata_documents
WITH keys AS (
    SELECT 'charging_sessions' AS table_name, session_uid FROM silver_sessions
    UNION ALL
    SELECT 'session_metadata', session_uid FROM metadata_documents WHERE is_valid
)
SELECT table_name, if(session_uid IS NULL, 'not_null', 'unique') AS test_name, session_uid, count(*) AS n_rows
FROM keys
GROUP BY ALL
HAVING session_uid IS NULL OR count(*) > 1
