-- uses: downloads
-- Every catalog dataset with its tier, download record, and whether it is active and still waiting.
SELECT * REPLACE (coalesce(status, 'pending') AS status),
    CASE
        WHEN types && ['forecasting', 'time series forecasting', 'probabilistic forecasting', 'anomaly detection']
            THEN 1
        WHEN types && ['regression', 'imputation', 'prediction'] THEN 2
        ELSE 3
    END AS tier,
    enrich_skip = 0 AND dedup_action = 'KEEP' AND homepage <> '' AND NOT starts_with(lower(source_name), 'suite_')
        AND lower(dataset_origin) IS DISTINCT FROM 'synthetic'
        AND (types IS NULL OR NOT types <@ [
            'classification', 'image classification', 'text classification', 'object detection', 'language modeling',
            'nlp', 'sentiment analysis', 'machine translation', 'question answering', 'named entity recognition',
            'text generation']) AS active,
    active AND coalesce(status, 'pending') NOT IN ('success', 'running') AS waiting
FROM datasets
LEFT JOIN (SELECT dataset_id, list(lower(task_type)) AS types FROM dataset_tasks GROUP BY ALL) USING (dataset_id)
LEFT JOIN downloads USING (dataset_id)
