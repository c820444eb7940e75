SELECT
    id AS model_id, snapshot_date, provider, prompt_price_per_1k, completion_price_per_1k,
    max_context_window, updated_at::DATE AS effective_start_date,
    row_number() OVER (PARTITION BY id ORDER BY snapshot_date) AS entry_no
FROM (SELECT DISTINCT * FROM model_snapshots WHERE updated_at IS NOT NULL)
