-- uses: catalogue_entries
WITH RECURSIVE walk AS (
    SELECT
        model_id, entry_no, true AS opens,
        prompt_price_per_1k AS stored_prompt, completion_price_per_1k AS stored_completion
    FROM catalogue_entries
    WHERE entry_no = 1
    UNION ALL
    SELECT
        entry.model_id,
        entry.entry_no,
        coalesce(prompt_price_per_1k != stored_prompt, false)
            OR coalesce(completion_price_per_1k != stored_completion, false) AS differs,
        if(differs, prompt_price_per_1k, stored_prompt),
        if(differs, completion_price_per_1k, stored_completion)
    FROM walk
    JOIN catalogue_entries AS entry
        ON entry.model_id = walk.model_id AND entry.entry_no = walk.entry_no + 1
)
SELECT
    row_number() OVER (ORDER BY snapshot_date, model_id) AS model_sk,
    model_id, provider, prompt_price_per_1k, completion_price_per_1k, max_context_window,
    effective_start_date,
    coalesce(lead(effective_start_date) OVER history - 1, DATE '9999-12-31') AS effective_end_date,
    (lead(entry_no) OVER history IS NULL)::INT AS is_current,
    snapshot_date, entry_no
FROM catalogue_entries JOIN walk USING (model_id, entry_no)
WHERE opens
WINDOW history AS (PARTITION BY model_id ORDER BY entry_no)
