-- uses: consistent_messages, dim_models
SELECT
    id, model_id, created_at,
    CASE
        WHEN created_at IS NULL THEN 'no_time'
        WHEN count(model_sk) = 0 THEN 'unknown_model'
        WHEN created_at < min(effective_start_date) THEN 'before_first_version'
        ELSE 'last_day_gap'
    END AS reason,
    coalesce(prompt_tokens::BIGINT, 0) + completion_tokens AS tokens
FROM consistent_messages LEFT JOIN dim_models USING (model_id)
GROUP BY id, model_id, created_at, prompt_tokens, completion_tokens
HAVING count(*) FILTER (created_at BETWEEN effective_start_date AND effective_end_date) = 0
