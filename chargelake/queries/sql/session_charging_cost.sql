-- uses: hourly_gains, site_prices
SELECT
    session_uid,
    site,
    sum(gain) AS energy_kwh,
    coalesce(sum(gain) FILTER (usd_per_mwh IS NOT NULL), 0) AS priced_kwh,
    sum(gain * usd_per_mwh / 1000) AS cost_usd
FROM hourly_gains LEFT JOIN site_prices USING (site, hour_start)
GROUP BY ALL
