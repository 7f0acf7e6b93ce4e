-- uses: checked, steps
SELECT task_id, model_name, window_idx, target_name, n_scored, n_rejected, n_slots - n_scored - n_rejected AS n_open,
    mae, mase
FROM (
    SELECT task_id, model_name, window_idx, target_name, count(*) - count(problem) AS n_scored,
        count(problem) AS n_rejected
    FROM checked WHERE problem IS DISTINCT FROM 'no_slot' GROUP BY ALL)
JOIN (SELECT task_id, window_idx, target_name, count(*) AS n_slots FROM slots GROUP BY ALL)
    USING (task_id, window_idx, target_name)
LEFT JOIN (
    SELECT task_id, model_name, window_idx, target_name, avg(abs(e)) FILTER (NOT isnan(y)) AS mae,
        avg(abs(e) / a) FILTER (isfinite(e / a)) AS mase
    FROM steps WHERE submitted GROUP BY ALL) USING (task_id, model_name, window_idx, target_name)
