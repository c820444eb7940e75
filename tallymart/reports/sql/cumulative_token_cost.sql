-- uses: costed_facts
WITH spent AS (
    SELECT message_created_at::DATE AS usage_date, cost FROM costed_facts
),
days AS (
    SELECT unnest(generate_series(min(usage_date), max(usage_date), INTERVAL 1 DAY))::DATE
        AS usage_date
    FROM spent
)
SELECT
    usage_date,
    coalesce(sum(cost), 0) AS token_cost,
    sum(token_cost) OVER (PARTITION BY date_trunc('month', usage_date) ORDER BY usage_date)
        AS month_to_date_cost,
    sum(token_cost) OVER (ORDER BY usage_date) AS cumulative_cost
FROM days LEFT JOIN spent USING (usage_date)
GROUP BY usage_date
