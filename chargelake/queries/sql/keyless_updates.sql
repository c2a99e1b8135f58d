-- uses: utc_updates
SELECT * FROM utc_updates WHERE session_uid IS NULL
