-- uses: fact_messages, dim_users, dim_models, dim_date
SELECT table_name, key_value, count(*) AS occurrences
FROM (
    SELECT 'chat_messages' AS table_name, id AS key_value FROM chat_messages
    UNION ALL SELECT 'message_reviews', id FROM message_reviews
    UNION ALL SELECT 'model_snapshots', id || '|' || snapshot_date FROM model_snapshots
    UNION ALL SELECT 'fact_messages', id FROM fact_messages
    UNION ALL SELECT 'dim_users', user_sk::VARCHAR FROM dim_users
    UNION ALL SELECT 'dim_models', model_sk::VARCHAR FROM dim_models
    UNION ALL SELECT 'dim_date', date_key FROM dim_date
)
GROUP BY ALL
HAVING occurrences > 1
