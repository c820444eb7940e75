-- uses: catalogue_entries
SELECT
    row_number() OVER (ORDER BY model_id) AS model_sk,
    * EXCLUDE (snapshot_date, entry_no),
    DATE '9999-12-31' AS effective_end_date,
    1 AS is_current
FROM catalogue_entries
WHERE snapshot_date = (SELECT min(snapshot_date) FROM model_snapshots)
