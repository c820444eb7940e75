-- uses: attributed_messages
SELECT id, created_at, user_id FROM attributed_messages
