SELECT count(*) AS total_users FROM app_users WHERE created_at >= TIMESTAMP '2026-06-30 13:00:00'
