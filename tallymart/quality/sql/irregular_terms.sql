SELECT
    term.id, user_id, plan_type, start_time, end_time,
    start_time + to_months(months) AS expected_end,
    CASE
        WHEN start_time IS NULL OR end_time IS NULL THEN 'missing_time'
        WHEN end_time < expected_end THEN 'too_short'
        WHEN end_time > expected_end THEN 'too_long'
    END AS problem
FROM user_subscriptions AS term
JOIN subscription_plans ON subscription_plans.id = plan_id
JOIN (VALUES ('Free', 18), ('Basic', 3), ('Ultra', 12)) AS standard(plan_type, months)
    USING (plan_type)
WHERE problem IS NOT NULL
