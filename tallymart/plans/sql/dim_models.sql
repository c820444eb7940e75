-- uses: price_versions
SELECT * EXCLUDE (snapshot_date, entry_no) FROM price_versions
