-- uses: raw_cells
SELECT
    table_name,
    count(cells) AS row_count,
    count(DISTINCT id) AS distinct_ids,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
    coalesce(sum(length(array_to_string(texts, ''))), 0)::BIGINT AS text_chars
FROM unnest([
    'chat_messages', 'chat_conversations', 'message_reviews', 'app_users',
    'user_subscriptions', 'app_reviews', 'subscription_plans', 'model_snapshots'
]) AS copied(table_name)
LEFT JOIN raw_cells USING (table_name)
GROUP BY table_name
