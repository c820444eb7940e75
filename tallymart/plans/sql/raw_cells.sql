SELECT 'chat_messages' AS table_name, id, [*COLUMNS(*)] AS cells,
    [id, conversation_id, model_id, prompt_text, error_log, attachment_log, output_file_log]
        AS texts
FROM (SELECT COLUMNS(*)::VARCHAR FROM chat_messages)
UNION ALL
SELECT 'chat_conversations', id, [*COLUMNS(*)], [id, user_id, title]
FROM (SELECT COLUMNS(*)::VARCHAR FROM chat_conversations)
UNION ALL
SELECT 'message_reviews', id, [*COLUMNS(*)], [id, message_id, rating, category, review_text]
FROM (SELECT COLUMNS(*)::VARCHAR FROM message_reviews)
UNION ALL
SELECT 'app_users', id, [*COLUMNS(*)], [id, display_name, email, profile_note]
FROM (SELECT COLUMNS(*)::VARCHAR FROM app_users)
UNION ALL
SELECT 'user_subscriptions', id, [*COLUMNS(*)], [id, user_id, plan_id, active_status, admin_note]
FROM (SELECT COLUMNS(*)::VARCHAR FROM user_subscriptions)
UNION ALL
SELECT 'app_reviews', id, [*COLUMNS(*)], [id, user_id, rating, review_text]
FROM (SELECT COLUMNS(*)::VARCHAR FROM app_reviews)
UNION ALL
SELECT 'subscription_plans', id, [*COLUMNS(*)], [id, plan_type, description]
FROM (SELECT COLUMNS(*)::VARCHAR FROM subscription_plans)
UNION ALL
SELECT 'model_snapshots', id, [*COLUMNS(*)], [id, provider, remark]
FROM (SELECT COLUMNS(*)::VARCHAR FROM model_snapshots)
