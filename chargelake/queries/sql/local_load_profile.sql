-- DuckDB also knows abbreviations such as PST, which are not IANA names.
-- uses: hourly_ev_demand
WITH zones AS (
    SELECT site, time_zone FROM charging_sites
    WHERE time_zone IN (SELECT name FROM pg_timezone_names() WHERE len(name) > 3)
), hours AS (
    SELECT site, ev_kwh, timezone(coalesce(time_zone, 'UTC'), timezone('UTC', hour_start)) AS local_ts
    FROM hourly_ev_demand LEFT JOIN zones USING (site)
), cells AS (
    SELECT
        site, isodow(local_ts)::INT AS iso_weekday, hour(local_ts)::INT AS local_hour,
        count(*) AS n_hours, sum(ev_kwh) AS ev_kwh
    FROM hours
    GROUP BY ALL
)
SELECT *, ev_kwh / nullif(sum(ev_kwh) OVER (PARTITION BY site), 0) AS site_share FROM cells
