WITH dates AS (
    SELECT session_dt AS day FROM meter_readings
    UNION
    SELECT make_timestamp(epoch_us(measured_at))::DATE FROM pv_readings
)
SELECT
    date_day,
    year(date_day)::INT AS year_no,
    quarter(date_day)::INT AS quarter_no,
    month(date_day)::INT AS month_no,
    day(date_day)::INT AS day_no,
    isoyear(date_day)::INT AS iso_year,
    week(date_day)::INT AS iso_week,
    isodow(date_day)::INT AS iso_weekday,
    isodow(date_day) > 5 AS is_weekend
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date_day FROM dates)
