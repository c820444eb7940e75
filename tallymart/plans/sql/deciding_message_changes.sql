SELECT DISTINCT ON (id) * FROM message_changes ORDER BY id, lsn DESC
