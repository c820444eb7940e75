-- uses: costed_facts, dim_models
SELECT
    CASE grouping(provider, fact.model_id)
        WHEN 0 THEN 'model' WHEN 1 THEN 'provider' ELSE 'total' END
        AS cost_level,
    provider, fact.model_id,
    count(*) AS messages,
    count(*) - count(model_sk) AS unmatched_messages,
    coalesce(sum(prompt_token_prices), 0) AS prompt_cost,
    coalesce(sum(completion_token_prices), 0) AS completion_cost,
    coalesce(sum(cost), 0) AS token_cost
FROM costed_facts AS fact LEFT JOIN dim_models USING (model_sk)
GROUP BY ROLLUP (provider, fact.model_id)
