-- uses: downloads
SELECT dataset_id, if(status = 'failed', 'fix_download', 'write_loader') AS need, unified_id, title, local_path,
    error_message
FROM datasets JOIN downloads USING (dataset_id)
WHERE status = 'failed' OR (status = 'success' AND dataloader_created = 0)
