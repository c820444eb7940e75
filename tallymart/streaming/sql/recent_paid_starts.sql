SELECT count(*) AS total_vip_users
FROM subscription_changes
WHERE plan_id IN ('plan_basic', 'plan_ultra') AND start_time >= TIMESTAMP '2026-06-30 13:00:00'
