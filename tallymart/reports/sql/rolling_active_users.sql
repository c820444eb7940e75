-- uses: attributed_messages
WITH active AS (
    SELECT DISTINCT user_id, created_at::DATE AS active_on
    FROM attributed_messages
    WHERE user_id IS NOT NULL
),
days AS (
    SELECT unnest(generate_series(min(active_on), max(active_on), INTERVAL 1 DAY))::DATE
        AS usage_date
    FROM active
)
SELECT
    usage_date,
    count(DISTINCT user_id) FILTER (active_on = usage_date) AS users_1d,
    count(DISTINCT user_id) FILTER (active_on > usage_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_30d,
    100 * users_1d / nullif(users_30d, 0) AS stickiness_pct
FROM days LEFT JOIN active ON active_on BETWEEN usage_date - 29 AND usage_date
GROUP BY usage_date
