-- uses: latest_subscriptions
SELECT *, 100 * churned_users / nullif(subscribed_at_start, 0) AS churn_rate_pct
FROM (
    SELECT
        opening::DATE AS month_start,
        (
            SELECT count(DISTINCT user_id) FROM user_subscriptions
            WHERE start_time <= opening AND (end_time > opening OR end_time IS NULL)
        ) AS subscribed_at_start,
        (
            SELECT count(user_id) FROM latest_subscriptions
            WHERE active_status = 'Expired' AND date_trunc('month', end_time) = opening
        ) AS churned_users
    FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH)
        AS months(opening)
)
