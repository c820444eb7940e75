-- uses: staged_messages, price_versions
SELECT
    id, message.model_id, created_at, provider, effective_start_date,
    (0.001 * prompt_tokens::DECIMAL(19) * prompt_price_per_1k)::DECIMAL(34, 11)
        AS prompt_token_prices,
    (0.001 * completion_tokens::DECIMAL(19) * completion_price_per_1k)::DECIMAL(34, 11)
        AS completion_token_prices
FROM staged_messages AS message
LEFT JOIN price_versions
    ON price_versions.model_id = message.model_id
    AND created_at::DATE BETWEEN effective_start_date AND effective_end_date
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC) = 1
