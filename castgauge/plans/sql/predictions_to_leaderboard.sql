-- uses: usable, task_slots, task_scores
WITH complete AS (
    SELECT task_id, model_name, scores[-1] AS mase
    FROM (SELECT task_id, model_name, count(*) AS n_slots FROM usable GROUP BY ALL)
    JOIN task_slots USING (task_id, n_slots)
    JOIN task_scores USING (task_id, model_name)
    WHERE model_name <> 'seasonal_naive'
    UNION ALL
    SELECT task_id, model_name, scores[-1] FROM task_scores WHERE NOT submitted
), grid AS (
    SELECT *, round(least(greatest(coalesce(mase / baseline, 1), 0.01), 100), 9) AS relative
    FROM (
        SELECT task_id, mase AS baseline,
            unnest(list_distinct((SELECT list(DISTINCT model_name) FROM predictions) || ['seasonal_naive']))
                AS model_name
        FROM complete JOIN task_slots USING (task_id)
        WHERE complete.model_name = 'seasonal_naive' AND has_data AND isfinite(mase) AND mase > 0)
    LEFT JOIN complete USING (task_id, model_name)
)
SELECT a.model_name,
    avg((a.relative < b.relative)::INT + 0.5 * (a.relative = b.relative)::INT)
        FILTER (a.model_name <> b.model_name) AS win_rate,
    1 - exp(avg(ln(a.relative))) AS skill_score,
    count(DISTINCT task_id) FILTER (a.mase IS NULL) AS num_failures
FROM grid a JOIN grid b USING (task_id) GROUP BY ALL
