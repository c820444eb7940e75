-- uses: dated_inserts
SELECT
    date_trunc('minute', created_at) - to_minutes(back) AS window_start,
    window_start + INTERVAL 10 MINUTES AS window_end,
    count(*) AS error_count,
    count(DISTINCT conversation_id) AS conversations_hit
FROM (SELECT *, unnest(range(10)) AS back FROM dated_inserts WHERE is_error)
GROUP BY window_start
HAVING error_count > 100
