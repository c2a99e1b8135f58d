-- uses: typed_readings
SELECT site, count(DISTINCT session_uid) AS sessions, count(*) AS readings FROM typed_readings GROUP BY site
