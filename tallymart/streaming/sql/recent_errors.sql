SELECT count(*) AS total_error_messages
FROM message_changes
WHERE is_error AND created_at >= TIMESTAMP '2026-06-30 13:55:00'
