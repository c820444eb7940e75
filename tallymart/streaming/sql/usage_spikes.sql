-- uses: message_throughput
SELECT
    window_start, messages,
    (sum(messages) OVER (ORDER BY window_start RANGE INTERVAL 1 HOUR PRECEDING) - messages)::BIGINT
        AS previous_hour_messages
FROM message_throughput
QUALIFY messages >= 20 AND 4 * messages > previous_hour_messages
