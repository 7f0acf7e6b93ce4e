SELECT DISTINCT ON (setup_id, model_name) * REPLACE (
    if(isnan(test_error), NULL, test_error) AS test_error, if(isnan(wql), NULL, wql) AS wql,
    if(isnan(training_time_s), NULL, training_time_s) AS training_time_s,
    if(isnan(inference_time_s), NULL, inference_time_s) AS inference_time_s)
FROM (
    SELECT *, min(summary_id) OVER (
        PARTITION BY dataset_path, dataset_config, horizon, initial_cutoff, min_context_length, max_context_length,
            seasonality, eval_metric, extra_metrics, id_column, timestamp_column, target,
            generate_univariate_targets_from, known_dynamic_columns, past_dynamic_columns, static_columns,
            coalesce(
                [round(q, 4) FOR q IN try_cast(coalesce(quantile_levels, '[]') AS DOUBLE[])]::VARCHAR, quantile_levels)
        ) AS setup_id
    FROM summaries)
ORDER BY summary_id DESC
