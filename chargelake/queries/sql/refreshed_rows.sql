-- The bronze rows after a delivery has replaced each session that it has a valid reading of.
-- uses: landed_rows, delivered_sessions
SELECT * FROM landed_rows
UNION ALL BY NAME
SELECT * FROM meter_readings
WHERE concat_ws(':', site, session_id, session_start_ts) NOT IN (SELECT session_uid FROM delivered_sessions)
