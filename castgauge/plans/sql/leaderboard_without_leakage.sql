-- uses: result_grid
WITH replaced AS (
    SELECT *, least(greatest(coalesce(used / baseline, 1), 0.01), 100) AS relative
    FROM (
        SELECT setup_id, model_name, baseline, trained_on_this_dataset AS trained,
            if(trained, max(test_error) FILTER (model_name = 'brook_net') OVER (PARTITION BY setup_id), test_error)
                AS used
        FROM result_grid)
)
SELECT a.model_name,
    avg((a.relative < b.relative)::INT + 0.5 * (a.relative = b.relative)::INT)
        FILTER (a.model_name <> b.model_name) AS win_rate,
    1 - exp(avg(ln(a.relative))) AS skill_score,
    count(DISTINCT setup_id) FILTER (a.trained) AS n_replaced,
    count(DISTINCT setup_id) FILTER (a.used IS NULL) AS num_failures
FROM replaced a JOIN replaced b USING (setup_id) GROUP BY ALL
