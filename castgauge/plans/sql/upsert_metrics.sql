SELECT dataset_id, model_name, metric_name, prediction_length, context_window, dataset_split,
    nullif(arg_max_null(metric_value, write_id), 'nan'::DOUBLE) AS metric_value,
    arg_max(source_file, write_id) AS source_file, arg_max_null(computed_by, write_id) AS computed_by,
    arg_max(notes, write_id) AS notes, arg_max_null(created_at, write_id) AS created_at
FROM metric_log GROUP BY dataset_id, model_name, metric_name, prediction_length, context_window, dataset_split
