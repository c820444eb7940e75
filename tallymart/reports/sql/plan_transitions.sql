WITH moves AS (
    SELECT
        user_id, start_time,
        plan_id AS to_plan,
        lag(plan_id) OVER terms AS from_plan,
        lag(start_time) OVER terms AS earlier_start,
        list_position(['plan_free', 'plan_basic', 'plan_ultra'], to_plan)
            - list_position(['plan_free', 'plan_basic', 'plan_ultra'], from_plan) AS tiers_up
    FROM user_subscriptions
    WHERE user_id IS NOT NULL AND start_time IS NOT NULL
    WINDOW terms AS (PARTITION BY user_id ORDER BY start_time, id)
)
SELECT
    date_trunc('month', start_time)::DATE AS month_start, from_plan, to_plan,
    CASE sign(tiers_up) WHEN 1 THEN 'upgrade' WHEN -1 THEN 'downgrade'
        WHEN 0 THEN 'renewal' ELSE 'other' END
        AS direction,
    count(*) AS transitions,
    count(DISTINCT user_id) AS users,
    avg(epoch_us(start_time) - epoch_us(earlier_start)) / 8.64e10 AS avg_days_before
FROM moves
WHERE earlier_start IS NOT NULL
GROUP BY ALL
