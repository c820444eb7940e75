-- uses: staged_messages, deciding_message_changes
WITH compared AS (
    SELECT
        id,
        lsn AS last_lsn,
        concat_ws(
            ',',
            if(batch.conversation_id IS DISTINCT FROM live.conversation_id,
                'conversation_id', NULL),
            if(batch.model_id IS DISTINCT FROM live.model_id, 'model_id', NULL),
            if(batch.prompt_tokens IS DISTINCT FROM live.prompt_tokens, 'prompt_tokens', NULL),
            if(batch.completion_tokens IS DISTINCT FROM live.completion_tokens,
                'completion_tokens', NULL),
            if(batch.is_error IS DISTINCT FROM live.is_error, 'is_error', NULL),
            if(batch.created_at IS DISTINCT FROM live.created_at, 'created_at', NULL)
        ) AS differences,
        CASE
            WHEN lsn IS NULL AND batch.created_at >= TIMESTAMP '2026-05-01' THEN 'only_batch'
            WHEN op = 'delete' AND batch.id IS NOT NULL THEN 'deleted_in_stream'
            WHEN op != 'delete' AND batch.id IS NULL THEN 'only_stream'
            WHEN op != 'delete' AND differences != '' THEN 'different'
        END AS finding
    FROM staged_messages AS batch FULL JOIN deciding_message_changes AS live USING (id)
)
SELECT id, finding, if(finding = 'different', differences, NULL) AS differing_columns, last_lsn
FROM compared
WHERE finding IS NOT NULL
