-- uses: session_summary, daily_site_energy
SELECT 'mart_session_summary' AS table_name, count(*) AS n_rows, sum(energy_kwh) AS energy_kwh FROM session_summary
UNION ALL
SELECT 'mart_daily_site_energy', count(*), sum(total_energy_kwh) FROM daily_site_energy
