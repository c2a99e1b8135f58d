-- uses: session_extract, daily_site_energy
SELECT 'session_summary' AS table_name, count(*) AS n_rows, 11 AS n_columns FROM session_extract
UNION ALL
SELECT 'daily_energy', count(*), 10 FROM daily_site_energy
