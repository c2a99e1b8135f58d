-- uses: silver_sessions, delivered_sessions
SELECT *, 'kept' AS outcome FROM silver_sessions ANTI JOIN delivered_sessions USING (session_uid)
UNION ALL
SELECT *, 'replaced' FROM delivered_sessions SEMI JOIN silver_sessions USING (session_uid)
UNION ALL
SELECT *, 'inserted' FROM delivered_sessions ANTI JOIN silver_sessions USING (session_uid)
