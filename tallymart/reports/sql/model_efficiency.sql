-- uses: costed_facts
SELECT
    model_id, month_start,
    count(*) FILTER (NOT is_error) AS answers,
    100 * count(*) FILTER (is_error) / count(*) AS error_rate_pct,
    sum(cost) AS token_cost,
    sum(if(is_error, cost, 0)) AS wasted_cost,
    token_cost::DOUBLE / nullif(answers, 0) AS cost_per_answer,
    avg(list_position(['1', '2', '3', '4', '5'], last_rating)) AS avg_rating
FROM costed_facts
WHERE model_id IS NOT NULL
GROUP BY model_id, month_start
