-- uses: attributed_messages, consistent_messages, dim_users
SELECT
    user_id,
    date_trunc('month', created_at)::DATE AS month_start,
    plan_id,
    sum(coalesce(prompt_tokens::BIGINT, 0) + completion_tokens)::BIGINT AS tokens_used,
    monthly_token_limit,
    100 * tokens_used / nullif(monthly_token_limit, 0) AS usage_pct,
    (tokens_used > monthly_token_limit) IS TRUE AS over_limit
FROM attributed_messages SEMI JOIN consistent_messages USING (id) JOIN dim_users USING (user_id)
GROUP BY user_id, month_start, plan_id, monthly_token_limit
