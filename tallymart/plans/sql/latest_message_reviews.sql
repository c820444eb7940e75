-- uses: staged_messages
SELECT DISTINCT ON (message.id)
    message.id AS message_id, review.rating AS last_rating, review.category AS last_category
FROM staged_messages AS message
JOIN message_reviews AS review
    ON review.message_id = message.id AND review.created_at >= message.created_at
ORDER BY message.id, review.created_at DESC, review.id DESC
