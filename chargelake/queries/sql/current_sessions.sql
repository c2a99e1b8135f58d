-- uses: newest_updates
SELECT * EXCLUDE (load_dt) FROM newest_updates WHERE session_status IS DISTINCT FROM 'void'
