-- uses: staged_messages
WITH ordered AS (
    SELECT *, count(*) FILTER (NOT is_error) OVER thread AS answers_so_far
    FROM staged_messages
    WHERE conversation_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW thread AS (PARTITION BY conversation_id ORDER BY created_at, id)
),
runs AS (
    SELECT *, count(*) FILTER (is_error) OVER (PARTITION BY conversation_id, answers_so_far) AS run
    FROM ordered
)
SELECT
    conversation_id, user_id,
    count(*) AS messages,
    count(*) FILTER (is_error) AS errors,
    sum(coalesce(prompt_tokens::BIGINT, 0) + coalesce(completion_tokens, 0))::BIGINT AS tokens,
    min(created_at) AS first_message_at,
    max(created_at) AS last_message_at,
    last(model_id ORDER BY created_at, id) AS last_model_id,
    max(run) AS longest_error_run,
    last(is_error ORDER BY created_at, id) AS ended_in_error
FROM runs
LEFT JOIN (SELECT id AS conversation_id, user_id FROM chat_conversations) USING (conversation_id)
GROUP BY conversation_id, user_id
