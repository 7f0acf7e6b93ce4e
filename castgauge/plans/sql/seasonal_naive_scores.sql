-- uses: steps, task_slots, task_scores
-- The result of running the seasonal naive forecaster over the benchmark, without the time it took.
SELECT task_id, 'seasonal_naive' AS model_name,
    CASE WHEN NOT has_data THEN 'no_data' WHEN infinite THEN 'rejected' ELSE 'ok' END AS status,
    if(status = 'ok', scores[1], NULL) AS test_error,
    if(status = 'ok', scores[2:-2], NULL) AS extra_scores,
    if(status = 'ok', n_slots, NULL) AS num_forecasts
FROM task_slots
LEFT JOIN (SELECT task_id, bool_or(isinf(f)) AS infinite FROM steps WHERE NOT submitted GROUP BY ALL) USING (task_id)
LEFT JOIN (FROM task_scores WHERE NOT submitted) USING (task_id)
