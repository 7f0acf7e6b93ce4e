-- uses: latest_summaries
SELECT setup_id, dataset_path, dataset_config, horizon,
    max(test_error) FILTER (model_name = 'seasonal_naive') AS seasonal_naive,
    max(test_error) FILTER (model_name = 'alder_large') AS alder_large,
    max(test_error) FILTER (model_name = 'alder_small') AS alder_small,
    max(test_error) FILTER (model_name = 'brook_net') AS brook_net
FROM latest_summaries WHERE model_name IN ('seasonal_naive', 'alder_large', 'alder_small', 'brook_net') GROUP BY ALL
