-- uses: power_resample
SELECT
    site,
    date_trunc('month', mark_ts)::DATE AS month_start,
    mark_ts AS peak_at,
    sum(power_kw) AS peak_kw,
    count(*) AS sessions_at_peak
FROM power_resample
GROUP BY site, mark_ts
QUALIFY row_number() OVER (PARTITION BY site, month_start ORDER BY round(peak_kw, 6) DESC, mark_ts) = 1
