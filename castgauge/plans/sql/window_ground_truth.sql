-- uses: slots
SELECT task_id, window_idx, series_id, target_name, cut, timestamps[cut + 1:cut + horizon] AS timestamps, actual
FROM slots
