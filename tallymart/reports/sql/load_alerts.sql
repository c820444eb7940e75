-- uses: load_runs
SELECT
    run.proc_name, run.start_time,
    if(run.outcome = 'FAILED', 'FAILED', 'STUCK') AS alert,
    run.error_message,
    min(later.start_time) AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(run.start_time)) / 6e7 AS minutes_to_recovery
FROM load_runs AS run
LEFT JOIN load_runs AS later
    ON later.proc_name = run.proc_name AND later.outcome = 'SUCCESS'
        AND later.start_time > run.start_time
WHERE run.outcome = 'FAILED'
    OR (run.outcome = 'UNFINISHED' AND run.start_time < TIMESTAMP '2026-06-30 12:00:00')
GROUP BY run.proc_name, run.start_time, run.outcome, run.error_message
