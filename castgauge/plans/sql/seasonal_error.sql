-- uses: slots
SELECT task_id, window_idx, series_id, target_name, len(diffs) AS n_diffs, a AS abs_error, s AS squared_error FROM slots
