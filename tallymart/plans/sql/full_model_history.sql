-- uses: catalogue_entries
WITH opening AS (
    SELECT *, (provider, prompt_price_per_1k, completion_price_per_1k, max_context_window) AS state
    FROM catalogue_entries
    QUALIFY entry_no = 1
        OR state IS DISTINCT FROM lag(state) OVER (PARTITION BY model_id ORDER BY entry_no)
)
SELECT
    model_id, (row_number() OVER history)::INT AS version_no,
    provider, prompt_price_per_1k, completion_price_per_1k, max_context_window,
    effective_start_date,
    coalesce(lead(effective_start_date) OVER history - 1, DATE '9999-12-31') AS effective_end_date,
    (lead(entry_no) OVER history IS NULL)::INT AS is_current
FROM opening
WINDOW history AS (PARTITION BY model_id ORDER BY entry_no)
