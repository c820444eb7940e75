-- uses: raw_control_totals, dim_models, dim_users, dim_date, fact_messages
SELECT 'raw' AS layer, table_name, row_count, NULL::VARCHAR AS load_status FROM raw_control_totals
UNION ALL
SELECT 'staging', table_name, distinct_ids, NULL FROM raw_control_totals
WHERE table_name NOT IN ('app_users', 'model_snapshots')
UNION ALL SELECT 'staging', 'model_snapshots', count(DISTINCT (id, snapshot_date)), NULL
FROM model_snapshots
UNION ALL SELECT 'mart', 'dim_models', count(*), 'SUCCESS' FROM dim_models
UNION ALL SELECT 'mart', 'dim_users', count(*), 'SUCCESS' FROM dim_users
UNION ALL SELECT 'mart', 'dim_date', count(*), 'SUCCESS' FROM dim_date
UNION ALL SELECT 'mart', 'fact_messages', count(*), 'SUCCESS' FROM fact_messages
