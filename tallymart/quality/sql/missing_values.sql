WITH gaps AS (
    SELECT DISTINCT 'model_snapshots' AS table_name, id, snapshot_date,
        COLUMNS(['updated_at']) IS NULL AS '\0'
    FROM model_snapshots
    UNION BY NAME
    SELECT 'user_subscriptions' AS table_name, id,
        COLUMNS(['user_id', 'plan_id', 'start_time']) IS NULL AS '\0'
    FROM user_subscriptions
    UNION BY NAME
    SELECT 'chat_conversations' AS table_name, id,
        COLUMNS(['user_id', 'created_at']) IS NULL AS '\0'
    FROM chat_conversations
    UNION BY NAME
    SELECT 'chat_messages' AS table_name, id,
        COLUMNS(['conversation_id', 'model_id', 'prompt_tokens', 'completion_tokens', 'created_at'])
            IS NULL AS '\0'
    FROM chat_messages
    UNION BY NAME
    SELECT 'message_reviews' AS table_name, id,
        COLUMNS(['message_id', 'created_at']) IS NULL AS '\0'
    FROM message_reviews
    UNION BY NAME
    SELECT 'app_reviews' AS table_name, id, COLUMNS(['user_id', 'created_at']) IS NULL AS '\0'
    FROM app_reviews
)
SELECT table_name, column_name, id, count(*) AS row_count
FROM (UNPIVOT gaps ON * EXCLUDE (table_name, id, snapshot_date)
    INTO NAME column_name VALUE is_missing)
WHERE is_missing
GROUP BY ALL
