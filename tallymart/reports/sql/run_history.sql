-- uses: load_runs
SELECT
    proc_name, start_time, outcome, has_start_row, end_time,
    (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds,
    rows_affected,
    CASE WHEN outcome = 'SUCCESS' THEN rows_affected::BIGINT - lag(rows_affected) OVER alike END
        AS rows_change
FROM load_runs
WINDOW alike AS (PARTITION BY proc_name, outcome ORDER BY start_time)
