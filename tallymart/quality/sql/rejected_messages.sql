-- uses: staged_messages, consistent_messages
SELECT
    id, model_id, is_error, completion_tokens, created_at,
    CASE
        WHEN completion_tokens IS NULL THEN 'null_tokens'
        WHEN completion_tokens < 0 THEN 'negative_tokens'
        WHEN completion_tokens > 0 THEN 'error_with_tokens'
        ELSE 'empty_answer'
    END AS reason
FROM staged_messages ANTI JOIN consistent_messages USING (id)
