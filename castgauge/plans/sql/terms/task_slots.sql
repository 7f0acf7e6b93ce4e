-- uses: slots
SELECT task_id, count(window_idx) AS n_slots, count(DISTINCT window_idx) = t.num_windows AS has_data
FROM eval_tasks t LEFT JOIN slots USING (task_id)
GROUP BY task_id, t.num_windows
