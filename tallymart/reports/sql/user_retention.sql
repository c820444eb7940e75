-- uses: attributed_messages, consistent_messages
WITH active AS (
    SELECT
        user_id,
        date_trunc('month', created_at)::DATE AS active_in,
        min(active_in) OVER (PARTITION BY user_id) AS cohort_month
    FROM attributed_messages SEMI JOIN consistent_messages USING (id)
    WHERE user_id IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT user_id) AS members FROM active GROUP BY cohort_month
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, active_in)::INT AS months_since,
    count(DISTINCT user_id) AS active_users,
    max(members) AS cohort_users,
    100 * active_users / cohort_users AS retention_pct
FROM active JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since
