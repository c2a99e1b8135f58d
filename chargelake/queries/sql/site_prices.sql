-- uses: latest_prices
SELECT site, hour_start, usd_per_mwh FROM charging_sites JOIN latest_prices USING (price_node)
