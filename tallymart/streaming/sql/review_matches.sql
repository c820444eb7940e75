SELECT DISTINCT
    review.id AS review_id, message_id, model_id, rating, category,
    (epoch_us(review.created_at) - epoch_us(message.created_at)) / 1e6 AS delay_seconds
FROM message_reviews AS review
JOIN chat_messages AS message
    ON message.id = message_id
    AND review.created_at BETWEEN message.created_at AND message.created_at + INTERVAL 24 HOURS
