SELECT site, session_dt, count(*) AS n_rows FROM meter_readings GROUP BY ALL
