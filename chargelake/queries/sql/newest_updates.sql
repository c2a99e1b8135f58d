-- uses: utc_updates
SELECT session_uid, * EXCLUDE (session_uid)
FROM utc_updates
WHERE session_uid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_uid ORDER BY updated_at DESC, update_id DESC) = 1
