-- uses: holdout_scores
SELECT dataset_id, target_name, horizon, seasonality, if(n_series IS NULL, 'failed', 'success') AS status,
    n_series, mase, mae, mse, rmse
FROM retry_tasks LEFT JOIN (FROM holdout_scores WHERE job = 'retry') USING (dataset_id)
