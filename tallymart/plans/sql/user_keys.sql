-- uses: latest_subscriptions
WITH arrivals AS (
    SELECT user_id, if(min(start_time) < TIMESTAMP '2026-01-01', 1, 2) AS first_load
    FROM user_subscriptions
    GROUP BY user_id
)
SELECT user_id, row_number() OVER (ORDER BY first_load, user_id) AS user_sk, first_load, plan_id
FROM arrivals JOIN latest_subscriptions USING (user_id)
