SELECT count(*) AS total_users, created_at
FROM app_users
WHERE created_at >= TIMESTAMP '2026-06-29 14:00:00'
GROUP BY created_at
