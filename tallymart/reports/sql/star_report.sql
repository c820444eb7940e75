-- uses: costed_facts, dim_date, dim_users, dim_models
SELECT
    year, quarter_name, is_weekend, plan_type, provider,
    count(*) AS messages,
    count(DISTINCT user_sk) AS active_users,
    count(*) FILTER (is_error) AS errors,
    count(*) FILTER (is_attached_file) AS attached_files,
    count(*) FILTER (is_ai_generated_file) AS generated_files,
    sum(coalesce(prompt_tokens::BIGINT, 0) + completion_tokens)::BIGINT AS tokens,
    sum(cost) AS token_cost
FROM costed_facts
LEFT JOIN dim_date USING (date_key)
LEFT JOIN dim_users USING (user_sk)
LEFT JOIN dim_models USING (model_sk)
GROUP BY ALL
