SELECT count(*) AS total_messages
FROM message_changes
WHERE created_at >= TIMESTAMP '2026-06-30 13:55:00'
