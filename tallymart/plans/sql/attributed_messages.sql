-- uses: staged_messages
SELECT message.*,
    CASE WHEN thread.created_at <= message.created_at THEN thread.user_id END AS user_id
FROM staged_messages AS message
LEFT JOIN chat_conversations AS thread ON thread.id = message.conversation_id
