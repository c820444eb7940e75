-- uses: dated_inserts
SELECT
    time_bucket(INTERVAL 10 MINUTES, created_at) AS window_start,
    window_start + INTERVAL 10 MINUTES AS window_end,
    count(*) AS error_count
FROM dated_inserts
WHERE is_error
GROUP BY window_start
HAVING error_count > 100
