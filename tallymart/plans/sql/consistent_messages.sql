-- uses: staged_messages
SELECT * FROM staged_messages
WHERE completion_tokens >= 0 AND is_error = (completion_tokens = 0)
