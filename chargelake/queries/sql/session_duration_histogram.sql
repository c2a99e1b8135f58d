-- uses: session_summary
SELECT
    site,
    least(floor(duration_min / 30) * 30, 1440)::INT AS bin_start_min,
    count(*) AS sessions,
    count(*) FILTER (is_idle_session) AS idle_sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY site) AS site_share
FROM session_summary
GROUP BY site, bin_start_min
