-- uses: latest_summaries
SELECT setup_id, model_name, pairs.dataset_path, pairs.dataset_config,
    if(summary_id IS NULL, 'absent', 'failed') AS reason
FROM (
    SELECT *, unnest((SELECT list(DISTINCT model_name) FROM summaries)) AS model_name
    FROM (SELECT DISTINCT setup_id, dataset_path, dataset_config FROM latest_summaries)) pairs
LEFT JOIN latest_summaries USING (setup_id, model_name)
WHERE test_error IS NULL
