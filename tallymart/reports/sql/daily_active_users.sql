-- uses: unpriced_facts
SELECT
    date_key,
    count(DISTINCT user_sk) AS active_users,
    count(DISTINCT user_sk) FILTER (date_key = first_day) AS new_users,
    count(DISTINCT user_sk) FILTER (date_key > first_day) AS returning_users
FROM (
    SELECT
        user_sk,
        strftime(created_at, '%Y%m%d') AS date_key,
        min(date_key) OVER (PARTITION BY user_sk) AS first_day
    FROM unpriced_facts
    WHERE created_at IS NOT NULL
)
GROUP BY date_key
