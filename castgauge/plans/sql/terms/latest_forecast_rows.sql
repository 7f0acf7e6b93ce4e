SELECT DISTINCT ON (dataset_id, model_name, unique_id, cutoff, ds) * FROM forecast_rows ORDER BY row_id DESC
