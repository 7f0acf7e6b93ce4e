SELECT DISTINCT ON (dataset_id, model_name, prediction_length, context_window, dataset_split)
    dataset_id, model_name, prediction_length, context_window, dataset_split,
    if(isnan(metric_value), NULL, metric_value) AS metric_value, unified_id, title, source_name, temporal_resolution
FROM metric_log LEFT JOIN datasets USING (dataset_id)
WHERE model_name ILIKE 'alder%' AND metric_name = 'MASE'
ORDER BY write_id DESC
