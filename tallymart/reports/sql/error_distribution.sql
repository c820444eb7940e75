-- uses: fact_messages
SELECT
    date_key, model_id, last_category,
    count(*) AS errors,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY date_key) AS share_of_day_pct,
    100 * count(*) / sum(count(*)) OVER () AS share_of_all_pct
FROM fact_messages
WHERE is_error
GROUP BY date_key, model_id, last_category
