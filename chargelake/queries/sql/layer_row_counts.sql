-- uses: site_sizes, timestamp_problems, typed_readings, silver_sessions, session_summary, daily_site_energy
SELECT
    site,
    n_rows AS bronze_rows,
    (SELECT coalesce(sum(n_rows), 0)::BIGINT FROM timestamp_problems WHERE site = b.site) AS rejected_rows,
    (SELECT count(*) FROM typed_readings WHERE site = b.site) AS silver_readings,
    (SELECT count(*) FROM silver_sessions WHERE site = b.site) AS silver_sessions,
    (SELECT coalesce(sum(n_readings), 0)::BIGINT FROM session_summary WHERE site = b.site) AS mart_readings,
    (SELECT count(*) FROM daily_site_energy WHERE site = b.site) AS daily_rows,
    (SELECT coalesce(sum(sessions), 0)::BIGINT FROM daily_site_energy WHERE site = b.site) AS daily_sessions
FROM site_sizes AS b
