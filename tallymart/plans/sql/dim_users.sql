-- uses: latest_subscriptions, latest_app_reviews
SELECT
    rank() OVER (ORDER BY user_id NULLS FIRST) AS user_sk,
    user_id, plan_id, rating AS user_last_rating, plan_type, monthly_token_limit,
    start_time, end_time, active_status
FROM latest_subscriptions
LEFT JOIN subscription_plans ON subscription_plans.id = plan_id
LEFT JOIN latest_app_reviews USING (user_id)
