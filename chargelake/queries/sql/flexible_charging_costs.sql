-- uses: session_spans, site_prices
WITH stays AS (
    SELECT
        *,
        energy_delivered_kwh AS energy_kwh,
        greatest(peak_power_kw, energy_delivered_kwh * 60 / duration_min) AS rate_kw,
        unnest(range(date_trunc('hour', first_reading_ts), session_end_ts, INTERVAL 1 HOUR)) AS hour_start
    FROM session_spans
    WHERE energy_delivered_kwh > 0.01 AND duration_min > 0
), hours AS (
    SELECT
        *,
        rate_kw * epoch(least(session_end_ts, hour_start + INTERVAL 1 HOUR) - greatest(first_reading_ts, hour_start))
            / 3600 AS room,
        sum(room) OVER (PARTITION BY session_uid ORDER BY hour_start) AS by_time,
        sum(room) OVER (PARTITION BY session_uid ORDER BY usd_per_mwh, hour_start) AS by_price
    FROM stays LEFT JOIN site_prices USING (site, hour_start)
)
SELECT
    session_uid,
    site,
    energy_kwh,
    rate_kw,
    sum((least(by_time, energy_kwh) - least(by_time - room, energy_kwh)) * usd_per_mwh / 1000) AS immediate_cost_usd,
    sum((least(by_price, energy_kwh) - least(by_price - room, energy_kwh)) * usd_per_mwh / 1000) AS cheapest_cost_usd
FROM hours
GROUP BY ALL
HAVING count(usd_per_mwh) = count(*)
