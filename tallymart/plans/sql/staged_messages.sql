SELECT DISTINCT
    id, conversation_id, model_id, prompt_tokens, completion_tokens,
    coalesce(regexp_matches(error_log, '[^ \t\r\n]'), false) AS is_error,
    coalesce(regexp_matches(attachment_log, '[^ \t\r\n]'), false) AS is_attached_file,
    coalesce(regexp_matches(output_file_log, '[^ \t\r\n]'), false) AS is_ai_generated_file,
    created_at
FROM chat_messages
