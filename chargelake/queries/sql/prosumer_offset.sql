-- uses: hourly_ev_demand, solar_hourly_production, pv_system_dimension, site_prices
WITH supply AS (
    SELECT site, hour_start, sum(energy_kwh) AS solar_kwh
    FROM solar_hourly_production JOIN pv_system_dimension USING (system_id)
    WHERE site IS NOT NULL
    GROUP BY ALL
), hours AS (
    SELECT site, hour_start, coalesce(ev_kwh, 0) AS ev_kwh, coalesce(solar_kwh, 0) AS solar_kwh
    FROM hourly_ev_demand FULL JOIN supply USING (site, hour_start)
)
SELECT
    hours.*,
    least(ev_kwh, solar_kwh) AS offset_kwh,
    ev_kwh - offset_kwh AS import_kwh,
    solar_kwh - offset_kwh AS export_kwh,
    usd_per_mwh,
    offset_kwh * usd_per_mwh / 1000 AS offset_value_usd
FROM hours LEFT JOIN site_prices USING (site, hour_start)
