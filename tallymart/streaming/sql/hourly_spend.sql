-- uses: deciding_message_changes, price_versions
WITH priced AS (
    SELECT
        date_trunc('hour', created_at) AS hour_start, message.model_id, model_sk,
        coalesce(0.001 * prompt_tokens::DECIMAL(19) * prompt_price_per_1k, 0)
            + coalesce(0.001 * completion_tokens::DECIMAL(19) * completion_price_per_1k, 0) AS cost
    FROM deciding_message_changes AS message
    LEFT JOIN price_versions
        ON price_versions.model_id = message.model_id
        AND created_at::DATE BETWEEN effective_start_date AND effective_end_date
    WHERE op != 'delete' AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC) = 1
)
SELECT
    hour_start, model_id,
    count(*) AS messages,
    count(*) - count(model_sk) AS unpriced_messages,
    sum(cost)::DECIMAL(38, 11) AS token_cost
FROM priced
GROUP BY hour_start, model_id
