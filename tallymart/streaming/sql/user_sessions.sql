-- uses: attributed_messages
WITH spaced AS (
    SELECT *, lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at, id) AS previous_at
    FROM attributed_messages
    WHERE user_id IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (created_at > previous_at + INTERVAL 30 MINUTES)
            OVER (PARTITION BY user_id ORDER BY created_at, id) AS session_no
    FROM spaced
)
SELECT
    user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS messages,
    sum(coalesce(prompt_tokens::BIGINT, 0) + coalesce(completion_tokens, 0))::BIGINT AS tokens
FROM numbered
GROUP BY user_id, session_no
