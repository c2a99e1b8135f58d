-- uses: prosumer_offset
SELECT
    site,
    hour_start::DATE AS energy_dt,
    first(hour_start ORDER BY round(solar_kwh, 6) DESC, hour_start) AS peak_hour,
    first(usd_per_mwh ORDER BY round(solar_kwh, 6) DESC, hour_start) AS peak_usd_per_mwh,
    sum(o.ev_kwh) AS ev_kwh,
    sum(o.ev_kwh * usd_per_mwh / 1000) AS actual_cost_usd,
    sum(o.ev_kwh) * peak_usd_per_mwh / 1000 AS peak_cost_usd,
    actual_cost_usd - peak_cost_usd AS saving_usd
FROM prosumer_offset AS o
WHERE usd_per_mwh IS NOT NULL
GROUP BY site, energy_dt
HAVING bool_or(solar_kwh > 0) AND bool_or(o.ev_kwh > 0)
