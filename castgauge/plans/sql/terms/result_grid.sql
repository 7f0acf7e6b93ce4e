-- uses: ranked
-- Every model in every ranked setup; one without a result has the baseline's error.
SELECT * EXCLUDE (baseline), setup_baseline AS baseline, coalesce(test_error, setup_baseline) AS error,
    least(greatest(coalesce(test_error / setup_baseline, 1), 0.01), 100) AS relative
FROM (
    SELECT *, unnest((SELECT list(DISTINCT model_name) FROM ranked)) AS model_name
    FROM (SELECT DISTINCT setup_id, baseline AS setup_baseline FROM ranked))
LEFT JOIN ranked USING (setup_id, model_name)
