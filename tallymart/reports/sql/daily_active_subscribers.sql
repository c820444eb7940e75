SELECT
    opening::DATE AS report_date, plan_id,
    count(*) AS subscriptions, count(DISTINCT user_id) AS subscribers
FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2026-06-30', INTERVAL 1 DAY)
    AS days(opening)
JOIN user_subscriptions ON start_time <= opening AND opening < coalesce(end_time, 'infinity')
WHERE user_id IS NOT NULL
GROUP BY ALL
