-- uses: silver_sessions, current_sessions
SELECT
    session_uid,
    energy_delivered_kwh AS metered_kwh,
    CASE WHEN isfinite(b.billed_kwh) THEN b.billed_kwh END AS billed_kwh,
    CASE
        WHEN b.session_uid IS NULL THEN 'no_record'
        WHEN s.session_uid IS NULL THEN 'no_readings'
        WHEN metered_kwh IS NULL OR isfinite(b.billed_kwh) IS NOT TRUE THEN 'unknown'
        WHEN abs(metered_kwh - b.billed_kwh) <= 0.25 + 1e-9 THEN 'match'
        ELSE 'mismatch'
    END AS outcome
FROM silver_sessions AS s FULL JOIN current_sessions AS b USING (session_uid)
