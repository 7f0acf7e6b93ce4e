-- uses: downloads
SELECT dataset_id, status AS last_status, if(status = 'failed', 'pending', status) AS status,
    * EXCLUDE (dataset_id, status)
FROM downloads
