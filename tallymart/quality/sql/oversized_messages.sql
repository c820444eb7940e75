-- uses: staged_messages
SELECT *
FROM (
    SELECT DISTINCT ON (message.id)
        message.id, model_id, snapshot_date,
        coalesce(prompt_tokens::BIGINT, 0) + coalesce(completion_tokens, 0) AS total_tokens,
        max_context_window
    FROM staged_messages AS message
    JOIN model_snapshots ON model_snapshots.id = model_id AND snapshot_date <= created_at::DATE
    ORDER BY message.id, snapshot_date DESC
)
WHERE total_tokens > max_context_window
