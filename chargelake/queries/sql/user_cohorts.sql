-- uses: current_sessions
WITH visits AS (
    SELECT *, date_trunc('month', min(connected_at) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM current_sessions
    WHERE user_id IS NOT NULL AND connected_at IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM visits GROUP BY ALL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, connected_at::DATE)::INT AS months_since,
    cohort_users,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) / cohort_users AS retention,
    count(*) AS sessions,
    coalesce(sum(billed_kwh) FILTER (isfinite(billed_kwh)), 0) AS billed_kwh
FROM visits JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_users
