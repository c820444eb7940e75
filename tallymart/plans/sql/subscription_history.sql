WITH turning_points AS (
    SELECT *, (user_id, plan_id, start_time, end_time, active_status) AS state
    FROM (SELECT DISTINCT * FROM subscription_changes)
    WINDOW log AS (PARTITION BY id ORDER BY lsn)
    QUALIFY op = 'delete'
        OR lag(op, 1, 'delete') OVER log = 'delete'
        OR state IS DISTINCT FROM lag(state) OVER log
)
SELECT
    id, lsn AS start_lsn, user_id, plan_id, start_time, end_time, active_status,
    committed_at AS valid_from,
    lead(committed_at) OVER (PARTITION BY id ORDER BY lsn) AS valid_to,
    valid_to IS NULL AS is_current
FROM turning_points
QUALIFY op != 'delete'
