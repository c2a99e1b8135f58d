-- uses: typed_readings
SELECT count(*) - (SELECT count(*) FROM typed_readings) AS n_bad FROM meter_readings
