-- uses: dim_users
SELECT
    plan_type,
    count(*) AS users,
    count(stars) AS rated_users,
    count(*) FILTER (stars < 3) AS low_ratings,
    avg(stars) AS avg_rating
FROM (SELECT *, list_position(['1', '2', '3', '4', '5'], user_last_rating) AS stars FROM dim_users)
WHERE user_id IS NOT NULL
GROUP BY plan_type
