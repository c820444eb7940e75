WITH arrivals AS (
    SELECT created_at AS moment, true AS is_user FROM app_users
    UNION ALL
    SELECT start_time, false FROM (SELECT DISTINCT * FROM subscription_changes)
    WHERE op = 'insert' AND plan_id IN ('plan_basic', 'plan_ultra')
)
SELECT
    date_trunc('hour', moment) AS hour_start,
    count(*) FILTER (is_user) AS new_users,
    count(*) FILTER (NOT is_user) AS paid_starts,
    (sum(new_users) OVER (ORDER BY hour_start))::BIGINT AS total_users
FROM arrivals
WHERE moment IS NOT NULL
GROUP BY hour_start
