-- uses: costed_facts
SELECT
    strftime(message_created_at, '%Y%m') AS month_key,
    count(*) AS facts,
    count(last_rating) AS rated_facts,
    sum(cost) AS token_cost,
    count(*) FILTER (
        message_created_at >= TIMESTAMP '2026-06-01'
        OR id IN (SELECT message_id FROM message_reviews WHERE created_at >= TIMESTAMP '2026-06-01')
    ) > 0 AS rewritten
FROM costed_facts
GROUP BY month_key
