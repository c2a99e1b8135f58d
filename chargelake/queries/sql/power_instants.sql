-- uses: typed_readings
SELECT session_uid, site, reading_ts, max(power_kw) AS power_kw
FROM typed_readings
WHERE power_kw IS NOT NULL
GROUP BY ALL
