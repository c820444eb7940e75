-- uses: costed_facts, dim_users
SELECT
    month_start,
    count(*) AS messages,
    count(DISTINCT user_sk) AS active_users,
    count(DISTINCT (date_key, user_sk)) FILTER (user_sk IS NOT NULL) / count(DISTINCT date_key)
        AS avg_daily_active_users,
    100 * count(*) FILTER (is_error) / count(*) AS error_rate_pct,
    sum(cost) AS token_cost,
    sum(sum(cost)) OVER (ORDER BY month_start) AS cumulative_cost,
    (
        SELECT count(user_id) FROM dim_users
        WHERE active_status = 'Expired' AND date_trunc('month', end_time) = month_start
    ) AS churned_users
FROM costed_facts
WHERE month_start IS NOT NULL
GROUP BY month_start
