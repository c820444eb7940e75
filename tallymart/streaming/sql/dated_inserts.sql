SELECT DISTINCT * FROM message_changes WHERE op = 'insert' AND created_at IS NOT NULL
