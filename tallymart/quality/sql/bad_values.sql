WITH judged AS (
    SELECT 'subscription_plans' AS table_name, 'plan_type' AS column_name, plan_type AS bad_value,
        plan_type IN ('Free', 'Basic', 'Ultra') AS is_allowed
    FROM subscription_plans
    UNION ALL
    SELECT 'user_subscriptions', 'active_status', active_status,
        active_status IN ('Active', 'Expired')
    FROM user_subscriptions
    UNION ALL
    SELECT 'user_subscriptions', 'plan_id', plan_id, plan_id IN (SELECT id FROM subscription_plans)
    FROM user_subscriptions
    UNION ALL
    SELECT 'load_logs', 'status', status, status IN ('RUNNING', 'SUCCESS', 'FAILED')
    FROM (SELECT DISTINCT * FROM load_logs)
    UNION ALL
    SELECT 'app_reviews', 'rating', rating, rating IN ('1', '2', '3', '4', '5') FROM app_reviews
    UNION ALL
    SELECT 'message_reviews', 'rating', rating, rating IN ('1', '2', '3', '4', '5')
    FROM (SELECT DISTINCT * FROM message_reviews)
)
SELECT table_name, column_name, bad_value, count(*) AS row_count
FROM judged
WHERE is_allowed IS NOT TRUE
GROUP BY ALL
