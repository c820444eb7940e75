-- uses: price_versions
SELECT
    snapshot_date,
    count(*) AS source_rows,
    count(*) - count(updated_at) AS skipped_rows,
    count(*) FILTER (entry_no = 1) AS new_models,
    count(*) FILTER (entry_no > 1) AS rows_expired,
    count(entry_no) AS rows_affected,
    (sum(count(entry_no)) OVER (ORDER BY snapshot_date))::BIGINT AS total_versions
FROM (SELECT DISTINCT id AS model_id, snapshot_date, updated_at FROM model_snapshots)
LEFT JOIN price_versions USING (model_id, snapshot_date)
GROUP BY snapshot_date
