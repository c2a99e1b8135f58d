-- uses: prosumer_offset
SELECT
    site,
    date_trunc('month', hour_start)::DATE AS month_start,
    sum(ev_kwh) AS ev_kwh,
    sum(solar_kwh) AS solar_kwh,
    sum(offset_kwh) AS offset_kwh,
    sum(offset_value_usd) AS offset_value_usd,
    sum(offset_kwh) / nullif(sum(ev_kwh), 0) AS self_sufficiency,
    sum(offset_kwh) / nullif(sum(solar_kwh), 0) AS self_consumption
FROM prosumer_offset
GROUP BY ALL
