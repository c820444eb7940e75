-- uses: fact_messages
SELECT
    *,
    coalesce(prompt_token_prices, 0) + coalesce(completion_token_prices, 0) AS cost,
    date_trunc('month', message_created_at)::DATE AS month_start
FROM fact_messages
