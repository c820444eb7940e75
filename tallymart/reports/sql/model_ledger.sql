-- uses: dim_models, costed_facts
SELECT
    model_id,
    count(*) AS versions,
    count(*) FILTER (is_current = 1) AS current_versions,
    max(effective_start_date) FILTER (is_current = 1) AS current_start,
    (SELECT count(*) FROM costed_facts WHERE model_id = dim_models.model_id) AS facts,
    (SELECT coalesce(sum(cost), 0) FROM costed_facts WHERE model_id = dim_models.model_id)
        AS token_cost
FROM dim_models
GROUP BY model_id
