-- uses: dated_inserts
SELECT
    time_bucket(INTERVAL 5 MINUTES, created_at) AS window_start,
    count(*) AS messages,
    count(*) FILTER (is_error) AS errors,
    100 * errors / messages AS error_rate_pct,
    sum(coalesce(prompt_tokens, 0))::BIGINT AS prompt_tokens
FROM dated_inserts
GROUP BY window_start
