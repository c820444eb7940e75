-- uses: baseline_models, dim_users, dim_date, unpriced_facts
WITH first_facts AS (
    SELECT
        unpriced_facts.* EXCLUDE (user_id, model_id, created_at),
        model_sk, baseline_models.model_id,
        strftime(created_at, '%Y%m%d') AS date_key,
        created_at AS message_created_at,
        (0.001 * prompt_tokens::DECIMAL(19) * prompt_price_per_1k)::DECIMAL(34, 11)
            AS prompt_token_prices,
        (0.001 * completion_tokens::DECIMAL(19) * completion_price_per_1k)::DECIMAL(34, 11)
            AS completion_token_prices
    FROM unpriced_facts
    LEFT JOIN baseline_models
        ON baseline_models.model_id = unpriced_facts.model_id
        AND created_at >= effective_start_date::TIMESTAMP
        AND created_at <= effective_end_date::TIMESTAMP
),
counts AS (
    SELECT 'dim_models' AS table_name,
        {kind: typeof(first(COLUMNS(*))), total: count(*), filled: count(COLUMNS(*))} AS '\0'
    FROM baseline_models
    UNION ALL BY NAME
    SELECT 'dim_users' AS table_name,
        {kind: typeof(first(COLUMNS(*))), total: count(*), filled: count(COLUMNS(*))} AS '\0'
    FROM dim_users
    UNION ALL BY NAME
    SELECT 'dim_date' AS table_name,
        {kind: typeof(first(COLUMNS(*))), total: count(*), filled: count(COLUMNS(*))} AS '\0'
    FROM dim_date
    UNION ALL BY NAME
    SELECT 'fact_messages' AS table_name,
        {kind: typeof(first(COLUMNS(*))), total: count(*), filled: count(COLUMNS(*))} AS '\0'
    FROM first_facts
    UNION ALL BY NAME
    SELECT 'load_logs' AS table_name,
        {kind: typeof(first(COLUMNS(*))), total: count(*), filled: count(COLUMNS(*))} AS '\0'
    FROM load_logs WHERE false
)
SELECT
    table_name, column_name,
    CASE figures.kind
        WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(figures.kind)
    END AS data_type,
    figures.total AS row_count,
    figures.total - figures.filled AS null_count
FROM (UNPIVOT counts ON * EXCLUDE table_name INTO NAME column_name VALUE figures)
