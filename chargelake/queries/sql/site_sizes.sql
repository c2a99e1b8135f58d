SELECT site, count(*) AS n_rows FROM meter_readings GROUP BY site
