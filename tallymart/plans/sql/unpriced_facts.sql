-- uses: attributed_messages, consistent_messages, dim_users, latest_message_reviews
SELECT message.*, user_sk, last_rating, last_category
FROM attributed_messages AS message
SEMI JOIN consistent_messages USING (id)
LEFT JOIN dim_users USING (user_id)
LEFT JOIN latest_message_reviews ON message_id = message.id
