-- uses: missing_values, broken_references, bad_values, text_lengths
-- uses: irregular_terms, oversized_messages, rejected_messages, unpriced_messages
-- uses: duplicate_keys, mart_references, version_soundness
SELECT 'check_required_columns' AS check_name, coalesce(sum(row_count), 0)::BIGINT AS findings
FROM missing_values
UNION ALL SELECT 'check_source_references', count(*) FROM broken_references
UNION ALL SELECT 'check_value_domains', coalesce(sum(row_count), 0)::BIGINT FROM bad_values
UNION ALL SELECT 'check_text_lengths', sum(too_long)::BIGINT FROM text_lengths
UNION ALL SELECT 'check_subscription_terms', count(*) FROM irregular_terms
UNION ALL SELECT 'check_context_window', count(*) FROM oversized_messages
UNION ALL SELECT 'rejected_messages', count(*) FROM rejected_messages
UNION ALL SELECT 'unpriced_messages', count(*) FROM unpriced_messages
UNION ALL SELECT 'check_duplicate_keys', count(*) FROM duplicate_keys
UNION ALL
SELECT 'check_mart_references', sum(orphans)::BIGINT
FROM mart_references WHERE dimension_state = 'current'
UNION ALL SELECT 'check_model_versions', count(*) FROM version_soundness WHERE NOT is_sound
