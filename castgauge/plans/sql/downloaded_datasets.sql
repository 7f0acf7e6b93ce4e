-- uses: entries
SELECT dataset_id, unified_id, title, source_name, temporal_resolution, tier, status, local_path, file_size_bytes,
    coalesce(dataloader_created = 1, false) AS has_loader
FROM entries WHERE status = 'success'
