-- uses: fact_messages, dim_date, dim_users, dim_models
SELECT fact_messages.*, year, quarter_name, is_weekend, provider, user_id, plan_type, active_status
FROM fact_messages
LEFT JOIN dim_date USING (date_key)
LEFT JOIN dim_users USING (user_sk)
LEFT JOIN dim_models USING (model_sk)
