-- uses: entries
SELECT tier, status, count(*) AS n_datasets, count(*) FILTER (active) AS n_active,
    coalesce(sum(file_size_bytes), 0)::BIGINT AS total_bytes, count(*) FILTER (dataloader_created = 1) AS n_with_loader
FROM entries GROUP BY ALL
