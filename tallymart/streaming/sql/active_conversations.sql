-- uses: dated_inserts
SELECT
    time_bucket(INTERVAL 5 MINUTES, created_at) + to_minutes(ahead) AS tick_time,
    count(DISTINCT conversation_id) AS active_conversations,
    count(*) AS messages
FROM (SELECT *, unnest([5, 10, 15, 20, 25, 30]) AS ahead FROM dated_inserts)
WHERE conversation_id IS NOT NULL
GROUP BY tick_time
