-- uses: hourly_gains
SELECT site, hour_start, count(*) AS sessions, sum(gain) AS ev_kwh FROM hourly_gains GROUP BY ALL
