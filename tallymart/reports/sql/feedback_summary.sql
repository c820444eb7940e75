-- uses: consistent_messages, latest_message_reviews
SELECT
    last_rating, last_category,
    count(*) AS messages,
    count(message_id) AS reviewed_messages,
    count(*) FILTER (is_error) AS errors,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM consistent_messages LEFT JOIN latest_message_reviews ON message_id = id
GROUP BY last_rating, last_category
