SELECT * EXCLUDE (lsn, op, committed_at), lsn AS last_lsn
FROM (SELECT DISTINCT ON (id) * FROM subscription_changes ORDER BY id, lsn DESC)
WHERE op != 'delete'
