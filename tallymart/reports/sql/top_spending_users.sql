-- uses: costed_facts, dim_users
WITH spending AS (
    SELECT
        month_start, user_sk, count(*) AS messages, sum(cost) AS token_cost,
        sum(sum(cost)) OVER (PARTITION BY month_start) AS month_cost
    FROM costed_facts
    WHERE month_start IS NOT NULL
    GROUP BY month_start, user_sk
)
SELECT
    month_start,
    (row_number() OVER (PARTITION BY month_start ORDER BY token_cost DESC, user_sk))::INT
        AS cost_rank,
    user_id, plan_type, messages, token_cost,
    100 * token_cost::DOUBLE / nullif(month_cost, 0)::DOUBLE AS share_pct
FROM spending JOIN dim_users USING (user_sk)
QUALIFY cost_rank <= 10
