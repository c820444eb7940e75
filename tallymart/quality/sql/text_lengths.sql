WITH texts AS (
    SELECT 'model_snapshots' AS table_name, id, provider
    FROM (SELECT DISTINCT * FROM model_snapshots)
    UNION ALL BY NAME
    SELECT 'subscription_plans' AS table_name, plan_type FROM subscription_plans
    UNION ALL BY NAME
    SELECT 'user_subscriptions' AS table_name, user_id, plan_id, active_status
    FROM user_subscriptions
    UNION ALL BY NAME
    SELECT 'app_reviews' AS table_name, rating FROM app_reviews
    UNION ALL BY NAME
    SELECT 'message_reviews' AS table_name, rating, category
    FROM (SELECT DISTINCT * FROM message_reviews)
    UNION ALL BY NAME
    SELECT DISTINCT 'chat_messages' AS table_name, id, conversation_id FROM chat_messages
)
SELECT
    table_name, column_name, allowed_bytes,
    max(strlen(text))::INT AS longest_bytes,
    count(*) FILTER (strlen(text) > allowed_bytes) AS too_long
FROM (
    VALUES
        ('model_snapshots', 'id', 50), ('model_snapshots', 'provider', 100),
        ('subscription_plans', 'plan_type', 8000), ('user_subscriptions', 'user_id', 8000),
        ('user_subscriptions', 'plan_id', 8000), ('user_subscriptions', 'active_status', 8000),
        ('app_reviews', 'rating', 8000), ('message_reviews', 'rating', 8000),
        ('message_reviews', 'category', 8000), ('chat_messages', 'id', 8000),
        ('chat_messages', 'conversation_id', 8000)
) AS limits(table_name, column_name, allowed_bytes)
LEFT JOIN (UNPIVOT texts ON * EXCLUDE table_name INTO NAME column_name VALUE text)
    USING (table_name, column_name)
GROUP BY table_name, column_name, allowed_bytes
