WITH children AS (
    SELECT 'chat_messages' AS table_name, 'chat_conversations' AS parent_table,
        id, conversation_id AS parent_id, created_at AS child_time
    FROM chat_messages
    UNION SELECT 'message_reviews', 'chat_messages', id, message_id, created_at FROM message_reviews
    UNION SELECT 'chat_conversations', 'app_users', id, user_id, created_at FROM chat_conversations
    UNION SELECT 'user_subscriptions', 'app_users', id, user_id, start_time FROM user_subscriptions
    UNION SELECT 'app_reviews', 'app_users', id, user_id, created_at FROM app_reviews
),
parents AS (
    SELECT 'chat_conversations' AS parent_table, id AS parent_id, created_at FROM chat_conversations
    UNION SELECT 'chat_messages', id, created_at FROM chat_messages
    UNION SELECT 'app_users', id, created_at FROM app_users
)
SELECT
    table_name, id, parent_id,
    CASE
        WHEN children.parent_id IS NULL THEN 'null_reference'
        WHEN parents.parent_id IS NULL THEN 'unknown_parent'
        WHEN child_time < created_at THEN 'before_parent'
    END AS problem
FROM children LEFT JOIN parents USING (parent_table, parent_id)
WHERE problem IS NOT NULL
