-- uses: refreshed_rows
WITH meter_readings AS (SELECT * FROM refreshed_rows) SELECT * FROM (${daily_site_energy})
