-- uses: holdout_scores
SELECT dataset_id, horizon, seasonality, if(n_series IS NULL, 'failed', 'success') AS status,
    n_series, mase, mae, mse, rmse
FROM sweep_tasks LEFT JOIN (FROM holdout_scores WHERE job = 'sweep') USING (dataset_id)
