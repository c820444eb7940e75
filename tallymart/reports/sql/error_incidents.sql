-- uses: staged_messages
WITH alerts AS (
    SELECT date_trunc('minute', created_at) - to_minutes(back) AS opens_at, count(*) AS errors
    FROM (SELECT created_at, unnest(range(10)) AS back FROM staged_messages WHERE is_error)
    WHERE created_at IS NOT NULL
    GROUP BY opens_at
    HAVING errors > 100
),
numbered AS (
    SELECT *, count(*) FILTER (opens_at > reach) OVER (ORDER BY opens_at) AS incident
    FROM (SELECT *, lag(opens_at) OVER (ORDER BY opens_at) + INTERVAL 10 MINUTES AS reach
        FROM alerts)
),
incidents AS (
    SELECT
        min(opens_at) AS incident_start,
        max(opens_at) + INTERVAL 10 MINUTES AS incident_end,
        max(errors) AS peak_errors
    FROM numbered
    GROUP BY incident
),
per_model AS (
    SELECT incidents.*, model_id, count(*) AS calls, count(*) FILTER (is_error) AS failures
    FROM incidents JOIN staged_messages
        ON created_at >= incident_start AND created_at < incident_end
    GROUP BY ALL
)
SELECT
    incident_start, incident_end, peak_errors,
    sum(calls)::BIGINT AS messages,
    sum(failures)::BIGINT AS errors,
    first(model_id ORDER BY failures DESC, model_id) FILTER (model_id IS NOT NULL AND failures > 0)
        AS top_model_id
FROM per_model
GROUP BY ALL
