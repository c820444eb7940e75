SELECT DISTINCT ON (user_id) id, user_id, rating, created_at
FROM app_reviews
WHERE user_id IS NOT NULL
ORDER BY user_id, created_at DESC NULLS LAST, id DESC
