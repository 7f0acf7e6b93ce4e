-- uses: checked, task_slots, task_scores
SELECT task_id, model_name,
    CASE WHEN NOT has_data THEN 'no_data' WHEN n_usable < n_slots OR n_stray > 0 THEN 'rejected' ELSE 'ok' END
        AS status,
    upper(eval_metric.name) AS eval_metric,
    if(status = 'ok', scores[1], NULL) AS test_error,
    if(status = 'ok', scores[2:-2], NULL) AS extra_scores,
    if(status = 'ok', n_slots, NULL) AS num_forecasts,
    coalesce(list_contains(trained_models, model_name), false) AS trained_on_this_dataset
FROM (
    SELECT task_id, model_name, count(*) FILTER (problem IS NULL) AS n_usable,
        count(*) FILTER (problem = 'no_slot') AS n_stray
    FROM checked GROUP BY ALL)
JOIN eval_tasks USING (task_id)
JOIN task_slots USING (task_id)
LEFT JOIN datasets USING (dataset_id)
LEFT JOIN (FROM task_scores WHERE submitted) USING (task_id, model_name)
