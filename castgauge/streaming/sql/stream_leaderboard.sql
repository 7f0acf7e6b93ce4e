-- uses: standings
SELECT model_name, n_results, win_rate, skill_score
FROM standings JOIN (SELECT model_name, count(test_error) AS n_results FROM ranked GROUP BY ALL) USING (model_name)
