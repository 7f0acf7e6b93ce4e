-- uses: result_grid
SELECT a.model_name AS model_1, b.model_name AS model_2,
    avg((a.error < b.error)::INT + 0.5 * (a.error = b.error)::INT) AS win_rate,
    1 - exp(avg(ln(least(greatest(if(a.error = b.error, 1, a.error / b.error), 0.01), 100)))) AS skill_score
FROM result_grid a JOIN result_grid b USING (setup_id) GROUP BY ALL
