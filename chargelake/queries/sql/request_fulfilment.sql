-- uses: silver_sessions, metadata_documents
WITH requests AS (
    SELECT site, session_dt, kwh_requested AS requested, coalesce(energy_delivered_kwh, 0) AS delivered
    FROM silver_sessions JOIN metadata_documents USING (session_uid)
    QUALIFY doc_id = max(doc_id) OVER (PARTITION BY session_uid)
)
SELECT
    site,
    date_trunc('month', session_dt)::DATE AS month_start,
    count(*) AS sessions,
    count(*) FILTER (delivered >= requested) AS met_sessions,
    sum(requested) AS requested_kwh,
    sum(delivered) AS delivered_kwh,
    coalesce(sum(requested - delivered) FILTER (delivered < requested), 0) AS shortfall_kwh
FROM requests
WHERE requested > 0
GROUP BY ALL
