-- uses: attributed_messages
WITH covered AS (
    SELECT DISTINCT ON (message.id) message.*, plan_id
    FROM attributed_messages AS message
    LEFT JOIN user_subscriptions AS term
        ON term.user_id = message.user_id
        AND start_time <= created_at AND created_at < coalesce(end_time, 'infinity')
    WHERE created_at IS NOT NULL
    ORDER BY message.id, start_time DESC, term.id DESC
)
SELECT
    date_trunc('month', created_at)::DATE AS month_start, plan_id,
    count(*) AS messages,
    count(DISTINCT user_id) AS active_users,
    sum(coalesce(prompt_tokens::BIGINT, 0) + coalesce(completion_tokens, 0))::BIGINT AS tokens
FROM covered
GROUP BY ALL
