WITH dated AS (
    SELECT 'app_users' AS table_name, list(created_at) AS times FROM app_users
    UNION ALL SELECT 'user_subscriptions', list(start_time) FROM user_subscriptions
    UNION ALL SELECT 'chat_conversations', list(created_at) FROM chat_conversations
    UNION ALL SELECT 'chat_messages', list(created_at) FROM chat_messages
    UNION ALL SELECT 'message_reviews', list(created_at) FROM message_reviews
    UNION ALL SELECT 'app_reviews', list(created_at) FROM app_reviews
    UNION ALL SELECT 'model_snapshots', list(snapshot_date::TIMESTAMP) FROM model_snapshots
)
SELECT
    table_name,
    coalesce(len([moment FOR moment IN times IF moment > as_of]), 0) AS future_rows,
    list_max([moment FOR moment IN times IF moment <= as_of]) AS newest_at,
    (epoch_us(as_of) - epoch_us(newest_at)) / 3.6e9 AS hours_behind,
    (hours_behind <= 24) IS NOT TRUE AS is_stale
FROM (SELECT *, TIMESTAMP '2026-06-30 14:00:00' AS as_of FROM dated)
