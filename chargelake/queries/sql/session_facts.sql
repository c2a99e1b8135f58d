-- The newest stored update before a load is the newest keyed update of all earlier loads.
-- uses: utc_updates
SELECT session_uid, * EXCLUDE (session_uid, load_dt)
FROM utc_updates AS u
WHERE session_uid IS NOT NULL
    AND (updated_at + INTERVAL 72 HOURS < (
        SELECT max(updated_at) FROM utc_updates WHERE session_uid IS NOT NULL AND load_dt < u.load_dt
    )) IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY session_uid ORDER BY updated_at DESC, update_id DESC) = 1
