-- uses: checked, task_slots, task_scores
WITH scored AS (
    SELECT task_id, model_name, num_windows, scores[1] AS test_error, n_slots AS num_forecasts
    FROM (
        SELECT task_id, model_name, count(*) AS n_submitted FROM checked GROUP BY ALL HAVING count(problem) = 0)
    JOIN eval_tasks USING (task_id)
    JOIN task_slots USING (task_id)
    JOIN (FROM task_scores WHERE submitted) USING (task_id, model_name)
    WHERE has_data AND n_submitted = n_slots
), reports AS (
    FROM (
        FROM run_reports
        QUALIFY row_number() OVER (PARTITION BY task_id, model_name, window_idx ORDER BY report_id DESC) = 1)
    JOIN scored USING (task_id, model_name)
    WHERE window_idx BETWEEN 0 AND num_windows - 1
), latest_entries AS (
    FROM (
        SELECT task_id, model_name, report_id, unnest(extra_info) AS entry, generate_subscripts(extra_info, 1) AS place
        FROM reports)
    WHERE entry.name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY task_id, model_name, entry.name ORDER BY report_id DESC, place DESC) = 1
)
SELECT task_id, model_name, test_error, num_forecasts, coalesce(n, 0) AS n_reports, training AS training_time_s,
    inference AS inference_time_s, coalesce(entries, []) AS extra_info
FROM scored
LEFT JOIN (
    SELECT task_id, model_name, count(*) AS n, sum(training_time_s) FILTER (NOT isnan(training_time_s)) AS training,
        sum(inference_time_s) FILTER (NOT isnan(inference_time_s)) AS inference
    FROM reports GROUP BY ALL
) USING (task_id, model_name)
LEFT JOIN (
    SELECT task_id, model_name, list(entry ORDER BY entry.name) AS entries FROM latest_entries GROUP BY ALL
) USING (task_id, model_name)
