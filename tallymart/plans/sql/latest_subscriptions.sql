SELECT DISTINCT ON (user_id) id, user_id, plan_id, start_time, end_time, active_status
FROM user_subscriptions
ORDER BY user_id, start_time DESC NULLS LAST, id DESC
