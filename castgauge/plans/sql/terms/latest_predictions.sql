SELECT DISTINCT ON (task_id, model_name, window_idx, series_id, target_name) *
FROM predictions ORDER BY prediction_id DESC
