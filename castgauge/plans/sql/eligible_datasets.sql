-- uses: entries
SELECT dataset_id, row_number() OVER (ORDER BY tier, dataset_id) - 1 AS position, tier, status, unified_id, title,
    source_name
FROM entries WHERE waiting
