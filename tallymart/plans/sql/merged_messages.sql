-- uses: staged_messages, deciding_message_changes
SELECT * EXCLUDE (is_attached_file, is_ai_generated_file), NULL::BIGINT AS last_lsn
FROM staged_messages ANTI JOIN deciding_message_changes USING (id)
UNION ALL BY NAME
SELECT * EXCLUDE (lsn, op, committed_at), lsn AS last_lsn
FROM deciding_message_changes
WHERE op != 'delete'
