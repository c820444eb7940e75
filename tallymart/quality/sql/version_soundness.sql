-- uses: dim_models
WITH shared AS (
    SELECT
        one.model_id,
        greatest(one.effective_start_date, other.effective_start_date) AS first_day,
        least(one.effective_end_date, other.effective_end_date) AS last_day
    FROM dim_models AS one
    JOIN dim_models AS other ON one.model_id = other.model_id AND one.model_sk < other.model_sk
    WHERE first_day <= last_day
),
overlapping AS (
    SELECT
        model_id,
        count(*) AS pairs,
        list_unique(flatten(list(generate_series(first_day, last_day, INTERVAL 1 DAY)))) AS days
    FROM shared
    GROUP BY model_id
)
SELECT
    model_id,
    count(*) AS versions,
    count(*) FILTER (is_current = 1) AS current_versions,
    count(*) FILTER (effective_end_date < effective_start_date) AS inverted_versions,
    coalesce(max(pairs), 0) AS overlapping_pairs,
    coalesce(max(days), 0)::BIGINT AS overlap_days,
    current_versions = 1 AND inverted_versions = 0 AND overlapping_pairs = 0 AS is_sound
FROM dim_models LEFT JOIN overlapping USING (model_id)
GROUP BY model_id
