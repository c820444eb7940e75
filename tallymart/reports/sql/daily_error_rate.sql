-- uses: consistent_messages
SELECT
    created_at::DATE AS usage_date,
    count(*) AS messages,
    count(*) FILTER (is_error) AS errors,
    100 * errors / messages AS error_rate_pct,
    100 * sum(errors) OVER week / sum(messages) OVER week AS error_rate_7d_pct
FROM consistent_messages
WHERE created_at IS NOT NULL
GROUP BY usage_date
WINDOW week AS (ORDER BY usage_date RANGE INTERVAL 6 DAYS PRECEDING)
