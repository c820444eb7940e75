WITH counts AS (
    SELECT 'user_subscriptions' AS table_name,
        [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0'
    FROM (SELECT DISTINCT * EXCLUDE admin_note FROM user_subscriptions)
    UNION ALL BY NAME
    SELECT 'chat_conversations' AS table_name,
        [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0'
    FROM (SELECT DISTINCT * EXCLUDE title FROM chat_conversations)
    UNION ALL BY NAME
    SELECT 'app_reviews' AS table_name,
        [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0'
    FROM (SELECT DISTINCT * EXCLUDE review_text FROM app_reviews)
    UNION ALL BY NAME
    SELECT 'message_reviews' AS table_name,
        [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0'
    FROM (SELECT DISTINCT * EXCLUDE review_text FROM message_reviews)
    UNION ALL BY NAME
    SELECT 'subscription_plans' AS table_name,
        [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0'
    FROM (SELECT DISTINCT * EXCLUDE description FROM subscription_plans)
    UNION ALL BY NAME
    SELECT 'model_snapshots' AS table_name,
        [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0'
    FROM (SELECT DISTINCT * EXCLUDE remark FROM model_snapshots)
)
SELECT
    table_name, column_name,
    figures[1] AS row_count, figures[1] - figures[2] AS null_count, figures[3] AS distinct_count
FROM (UNPIVOT counts ON * EXCLUDE table_name INTO NAME column_name VALUE figures)
