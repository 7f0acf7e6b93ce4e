-- uses: usable, task_slots, task_scores
WITH members AS (
    SELECT task_id, model_name, scores[-1] AS mase
    FROM (SELECT task_id, model_name, count(*) AS n_slots FROM usable GROUP BY ALL)
    JOIN task_slots USING (task_id, n_slots)
    JOIN task_scores USING (task_id, model_name)
    WHERE submitted AND has_data
), pooled AS (
    SELECT task_id, window_idx, target_name, coalesce(avg(term) FILTER (isfinite(term)), 'nan') AS mase
    FROM (
        SELECT task_id, window_idx, target_name, series_id, k, abs(min(y) - median(f)) / min(a) AS term
        FROM steps JOIN members USING (task_id, model_name) WHERE submitted GROUP BY ALL)
    GROUP BY ALL
)
SELECT DISTINCT ON (task_id) task_id, (count(*) OVER (PARTITION BY task_id))::INT AS n_members, ensemble_mase,
    if(mase IS NULL, NULL, model_name) AS best_model, mase AS best_mase
FROM members
JOIN (SELECT task_id, nullif(avg(mase), 'nan'::DOUBLE) AS ensemble_mase FROM pooled GROUP BY task_id) USING (task_id)
QUALIFY n_members >= 2
ORDER BY round(mase, 9) NULLS LAST, model_name
