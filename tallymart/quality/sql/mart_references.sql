-- uses: fact_messages, dim_users, price_versions, dim_date
WITH used AS (
    SELECT 'user_sk' AS key_column, user_sk::VARCHAR AS key_value, id FROM fact_messages
    UNION ALL SELECT 'model_sk', model_sk::VARCHAR, id FROM fact_messages
    UNION ALL SELECT 'date_key', date_key, id FROM fact_messages
),
offered AS (
    SELECT 'current' AS dimension_state, 'user_sk' AS key_column, user_sk::VARCHAR AS key_value
    FROM dim_users
    UNION ALL SELECT 'current', 'model_sk', model_sk::VARCHAR FROM price_versions
    UNION ALL SELECT 'current', 'date_key', date_key FROM dim_date
    UNION ALL
    SELECT 'stale', 'user_sk', (row_number() OVER ())::VARCHAR
    FROM user_subscriptions WHERE start_time < TIMESTAMP '2026-06-01' GROUP BY user_id
    UNION ALL
    SELECT 'stale', 'model_sk', model_sk::VARCHAR
    FROM price_versions WHERE snapshot_date < DATE '2026-06-01'
    UNION ALL SELECT 'stale', 'date_key', date_key FROM dim_date WHERE full_date < DATE '2026-06-01'
)
SELECT
    dimension_state, key_column,
    count(id) AS facts,
    count(id) - count(used.key_value) AS null_keys,
    count(used.key_value) - count(offered.key_value) AS orphans,
    count(offered.key_value) AS matched
FROM (
    SELECT dimension_state, unnest(['user_sk', 'model_sk', 'date_key']) AS key_column
    FROM unnest(['current', 'stale']) AS states(dimension_state)
)
LEFT JOIN used USING (key_column)
LEFT JOIN offered USING (dimension_state, key_column, key_value)
GROUP BY dimension_state, key_column
