-- uses: latest_forecast_rows
SELECT dataset_id, model_name, unique_id, cutoff, ds, len(draws)::INT AS n_samples, list_avg(draws) AS sample_mean,
    list_median(draws) AS sample_median,
    list_aggregate(draws, 'quantile_cont', [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS deciles
FROM (SELECT *, [v FOR v IN samples IF isfinite(v)] AS draws FROM latest_forecast_rows WHERE samples IS NOT NULL)
