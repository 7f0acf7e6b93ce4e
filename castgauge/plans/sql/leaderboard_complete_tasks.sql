-- uses: latest_summaries
WITH results AS (
    SELECT s.*, least(greatest(s.wql / b.wql, 0.01), 100) AS relative
    FROM latest_summaries s JOIN latest_summaries b USING (setup_id)
    WHERE b.model_name = 'seasonal_naive' AND isfinite(b.wql) AND b.wql > 0
        AND s.model_name NOT IN ('Alder_Large', 'isle_walk')
), complete AS (
    FROM results QUALIFY count(wql) OVER (PARTITION BY setup_id) = (SELECT count(DISTINCT model_name) FROM results)
)
SELECT model_name, (SELECT count(DISTINCT setup_id) FROM complete) AS n_setups,
    (SELECT count(DISTINCT setup_id) FROM results) - n_results AS num_failures,
    win_rate, skill_score, median_inference_time_s
FROM (SELECT model_name, count(wql) AS n_results FROM results GROUP BY ALL)
LEFT JOIN (
    SELECT a.model_name,
        avg((a.relative < b.relative)::INT + 0.5 * (a.relative = b.relative)::INT)
            FILTER (a.model_name <> b.model_name) AS win_rate,
        1 - exp(avg(ln(a.relative))) AS skill_score,
        median(a.inference_time_s) FILTER (a.model_name = b.model_name) AS median_inference_time_s
    FROM complete a JOIN complete b USING (setup_id) GROUP BY ALL) USING (model_name)
