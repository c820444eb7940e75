-- uses: attributed_messages
WITH journeys AS (
    SELECT
        learner.id AS learner_id,
        learner.created_at AS signed_up_at,
        min(message.created_at) AS first_at,
        count(DISTINCT message.created_at::DATE) > 1 AS came_back
    FROM app_users AS learner
    LEFT JOIN attributed_messages AS message
        ON message.user_id = learner.id AND message.created_at >= learner.created_at
    WHERE learner.created_at IS NOT NULL
    GROUP BY learner.id, learner.created_at
)
SELECT
    date_trunc('month', signed_up_at)::DATE AS signup_month,
    count(*) AS signed_up,
    count(first_at) AS activated,
    count(*) FILTER (came_back) AS returned,
    count(*) FILTER (came_back AND EXISTS (
        FROM user_subscriptions
        WHERE user_id = learner_id AND plan_id IN ('plan_basic', 'plan_ultra')
            AND start_time >= first_at
    )) AS converted,
    avg(epoch_us(first_at) - epoch_us(signed_up_at)) / 3.6e9 AS avg_hours_to_first_message
FROM journeys
GROUP BY signup_month
