-- uses: paired_transactions, session_spans
WITH matches AS (
    SELECT transaction_id, session_uid, abs(epoch_us(started_at) - epoch_us(first_reading_ts)) AS gap_us
    FROM paired_transactions JOIN session_spans USING (site, station_id)
    WHERE gap_us <= 300 * 1000000
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY gap_us, session_uid) = 1
        AND row_number() OVER (PARTITION BY session_uid ORDER BY gap_us, transaction_id) = 1
)
SELECT
    live.transaction_id,
    logged.session_uid,
    coalesce(live.site, logged.site) AS site,
    coalesce(live.station_id, logged.station_id) AS station_id,
    CASE WHEN live.site IS NULL THEN 'no_transaction' WHEN logged.site IS NULL THEN 'no_log' ELSE 'matched' END AS outcome,
    coalesce(live.started_at, first_reading_ts) AS started_at,
    energy_kwh AS live_kwh,
    energy_delivered_kwh AS logged_kwh
FROM paired_transactions AS live
LEFT JOIN matches USING (transaction_id)
FULL JOIN session_spans AS logged ON logged.session_uid = matches.session_uid
