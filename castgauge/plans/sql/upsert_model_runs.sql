SELECT DISTINCT ON (dataset_id, model_name) dataset_id, model_name,
    if(isnan(training_time_s), NULL, training_time_s) AS training_time_s,
    if(isnan(inference_time_s), NULL, inference_time_s) AS inference_time_s, num_forecasts, lib_version, ran_at,
    coalesce(first_value(trained_on_this_dataset) OVER (PARTITION BY dataset_id, model_name ORDER BY summary_id), false)
        AS trained_on_this
FROM summaries WHERE dataset_id IS NOT NULL ORDER BY summary_id DESC
