-- uses: newest_updates, session_facts
SELECT
    session_uid,
    if(f.update_id IS NULL, 'missing', 'stale') AS problem,
    n.update_id AS latest_update_id,
    n.updated_at AS latest_updated_at,
    n.load_dt AS latest_load_dt,
    f.update_id AS stored_update_id
FROM newest_updates AS n LEFT JOIN session_facts AS f USING (session_uid)
WHERE f.update_id IS DISTINCT FROM n.update_id
