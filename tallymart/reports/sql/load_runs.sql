WITH judged AS (
    SELECT
        *,
        CASE
            WHEN bool_or(status = 'FAILED') OVER run THEN 'FAILED'
            WHEN bool_or(status = 'SUCCESS') OVER run THEN 'SUCCESS'
        END AS ending
    FROM load_logs
    WINDOW run AS (PARTITION BY proc_name, start_time)
)
SELECT
    proc_name, start_time,
    coalesce(ending, 'UNFINISHED') AS outcome,
    bool_or(status = 'RUNNING') AS has_start_row,
    max(end_time) FILTER (status = ending) AS end_time,
    max(rows_affected) FILTER (status = ending) AS rows_affected,
    max(error_message) FILTER (status = 'FAILED') AS error_message
FROM judged
GROUP BY proc_name, start_time, ending
