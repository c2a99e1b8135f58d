SELECT
    price_node,
    date_trunc('hour', make_timestamp(epoch_us(p.hour_start))) AS hour_start,
    usd_per_mwh,
    make_timestamp(epoch_us(p.published_at)) AS published_at
FROM grid_prices AS p
WHERE isfinite(usd_per_mwh)
QUALIFY row_number() OVER (
    PARTITION BY price_node, floor(epoch(p.hour_start) / 3600) ORDER BY p.published_at DESC, usd_per_mwh DESC
) = 1
