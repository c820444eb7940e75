WITH paid AS (
    SELECT user_id, start_time, end_time FROM user_subscriptions
    WHERE user_id IS NOT NULL AND plan_id IN ('plan_basic', 'plan_ultra') AND end_time > start_time
),
openings AS (
    SELECT DISTINCT user_id, start_time AS spell_start
    FROM paid
    WHERE NOT EXISTS (
        FROM paid AS earlier
        WHERE earlier.user_id = paid.user_id
            AND earlier.start_time < paid.start_time AND earlier.end_time >= paid.start_time
    )
)
SELECT
    paid.user_id,
    (row_number() OVER (PARTITION BY paid.user_id ORDER BY spell_start))::INT AS spell_no,
    spell_start,
    max(end_time) AS spell_end,
    count(*) AS subscriptions,
    spell_start <= TIMESTAMP '2026-06-30 14:00:00' AND TIMESTAMP '2026-06-30 14:00:00' < spell_end
        AS is_ongoing
FROM paid ASOF JOIN openings ON paid.user_id = openings.user_id AND start_time >= spell_start
GROUP BY paid.user_id, spell_start
