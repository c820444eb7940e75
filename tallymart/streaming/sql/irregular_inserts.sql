SELECT DISTINCT
    lsn, id, created_at, committed_at,
    (epoch_us(committed_at) - epoch_us(created_at)) / 1e6 AS lag_seconds,
    CASE
        WHEN created_at IS NULL THEN 'no_time'
        WHEN committed_at > created_at + INTERVAL 600 SECONDS THEN 'late'
        WHEN committed_at < created_at - INTERVAL 60 SECONDS THEN 'future'
    END AS problem
FROM message_changes
WHERE op = 'insert' AND problem IS NOT NULL
