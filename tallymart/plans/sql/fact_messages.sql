-- uses: unpriced_facts, dim_models
SELECT
    user_sk, strftime(created_at, '%Y%m%d') AS date_key, model_sk, id, conversation_id,
    dim_models.model_id, prompt_tokens, completion_tokens,
    is_error, is_attached_file, is_ai_generated_file,
    (0.001 * prompt_tokens::DECIMAL(19) * prompt_price_per_1k)::DECIMAL(34, 11)
        AS prompt_token_prices,
    (0.001 * completion_tokens::DECIMAL(19) * completion_price_per_1k)::DECIMAL(34, 11)
        AS completion_token_prices,
    last_rating, last_category, created_at AS message_created_at
FROM unpriced_facts
LEFT JOIN dim_models
    ON dim_models.model_id = unpriced_facts.model_id
    AND created_at >= effective_start_date::TIMESTAMP
    AND created_at <= effective_end_date::TIMESTAMP
