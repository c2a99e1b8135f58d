-- uses: occupied_days
SELECT site, usage_dt, count(*) AS peak_sessions, instant AS peak_at
FROM (SELECT DISTINCT site, usage_dt, from_ts AS instant FROM occupied_days) JOIN occupied_days USING (site, usage_dt)
WHERE from_ts <= instant AND instant < to_ts
GROUP BY site, usage_dt, instant
QUALIFY row_number() OVER (PARTITION BY site, usage_dt ORDER BY peak_sessions DESC, instant) = 1
