-- uses: checked
SELECT task_id, model_name, window_idx, series_id, target_name, problem FROM checked WHERE problem IS NOT NULL
UNION ALL
SELECT task_id, model_name, window_idx, series_id, target_name, 'absent'
FROM slots
JOIN (SELECT DISTINCT task_id, model_name FROM predictions) USING (task_id)
ANTI JOIN predictions USING (task_id, model_name, window_idx, series_id, target_name)
