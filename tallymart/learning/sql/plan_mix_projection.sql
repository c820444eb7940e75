WITH RECURSIVE observed AS (
    SELECT
        user_id, opening,
        coalesce(max(list_position(['plan_free', 'plan_basic', 'plan_ultra'], plan_id))
            FILTER (opening < coalesce(end_time, 'infinity')), 0) AS tier
    FROM generate_series(TIMESTAMP '2025-02-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH)
        AS months(opening)
    JOIN user_subscriptions ON start_time <= opening
    WHERE user_id IS NOT NULL
    GROUP BY user_id, opening
),
steps AS (
    SELECT tier, lead(tier) OVER (PARTITION BY user_id ORDER BY opening) AS next_tier
    FROM observed
    QUALIFY next_tier IS NOT NULL
),
chances AS (
    SELECT tier, coalesce(next_tier, tier) AS goal,
        count(*) / sum(count(*)) OVER (PARTITION BY tier) AS chance
    FROM range(4) AS tiers(tier) LEFT JOIN steps USING (tier)
    GROUP BY tier, goal
),
projected AS (
    SELECT 0 AS months_ahead, tier::BIGINT AS tier, count(*)::DOUBLE AS users
    FROM observed
    WHERE opening = TIMESTAMP '2026-06-01'
    GROUP BY tier
    UNION ALL
    SELECT months_ahead + 1, goal, sum(users * chance)
    FROM projected JOIN chances USING (tier)
    WHERE months_ahead < 12
    GROUP BY months_ahead, goal
)
SELECT
    months_ahead::INT AS months_ahead,
    ['none', 'plan_free', 'plan_basic', 'plan_ultra'][tier + 1] AS plan_state,
    coalesce(users, 0) AS expected_users
FROM (SELECT months_ahead, unnest(range(4)) AS tier FROM range(13) AS months(months_ahead))
LEFT JOIN projected USING (months_ahead, tier)
