-- uses: result_grid
SELECT a.model_name,
    avg((a.relative < b.relative)::INT + 0.5 * (a.relative = b.relative)::INT)
        FILTER (a.model_name <> b.model_name) AS win_rate,
    1 - exp(avg(ln(a.relative))) AS skill_score
FROM result_grid a JOIN result_grid b USING (setup_id) GROUP BY ALL
