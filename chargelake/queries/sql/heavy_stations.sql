SELECT site, session_id AS station_id, count(*) AS est_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM meter_readings
GROUP BY site, session_id
QUALIFY est_rows * 500 >= total_rows
