SELECT DISTINCT * FROM message_changes
