-- uses: attributed_messages, dim_users
WITH metered AS (
    SELECT
        user_id,
        date_trunc('month', created_at)::DATE AS month_start,
        id AS message_id,
        created_at AS crossed_at,
        (
            sum(greatest(prompt_tokens::BIGINT, 0) + greatest(completion_tokens, 0))
                OVER (PARTITION BY user_id, month_start ORDER BY created_at, id)
        )::BIGINT AS tokens_used,
        monthly_token_limit
    FROM attributed_messages JOIN dim_users USING (user_id)
)
SELECT DISTINCT ON (user_id, month_start) *
FROM metered
WHERE tokens_used > monthly_token_limit
ORDER BY user_id, month_start, crossed_at, message_id
