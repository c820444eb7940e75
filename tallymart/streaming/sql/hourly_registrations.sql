-- uses: registration_trend
SELECT sum(total_users)::BIGINT AS total_users, date_trunc('hour', created_at) AS created_at
FROM registration_trend
GROUP BY ALL
