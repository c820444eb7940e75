-- uses: costed_facts, dim_models
WITH repriced AS (
    SELECT
        model_id, month_start, cost,
        (0.001 * prompt_tokens::DECIMAL(19) * prompt_price_per_1k)::DECIMAL(34, 11)
            + (0.001 * completion_tokens::DECIMAL(19) * completion_price_per_1k)::DECIMAL(34, 11)
            AS cost_today
    FROM costed_facts JOIN dim_models USING (model_id)
    WHERE is_current = 1 AND prompt_token_prices + completion_token_prices + cost_today IS NOT NULL
)
SELECT
    model_id, month_start, count(*) AS messages, sum(cost) AS historical_cost,
    sum(cost_today) AS cost_at_current_prices, sum(cost_today) - sum(cost) AS cost_change
FROM repriced
GROUP BY model_id, month_start
