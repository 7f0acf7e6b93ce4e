WITH writes AS (
    SELECT *, [0, write_id] AS place FROM metric_log
    UNION ALL BY NAME
    FROM (
        SELECT [1, summary_id] AS place, dataset_id, model_name, unnest(['MASE', 'MAE', 'RMSE', 'WQL']) AS metric_name,
            unnest([mase, mae, rmse, wql]) AS metric_value, horizon::INT AS prediction_length, 'test' AS dataset_split,
            dataset_path AS source_file, 'evaluator' AS computed_by
        FROM summaries WHERE dataset_id IS NOT NULL)
    WHERE isfinite(metric_value)
)
SELECT dataset_id, model_name, metric_name, prediction_length, context_window, dataset_split,
    nullif(last(metric_value ORDER BY place), 'nan'::DOUBLE) AS metric_value,
    last(source_file ORDER BY place) FILTER (source_file IS NOT NULL) AS source_file,
    last(computed_by ORDER BY place) AS computed_by, last(notes ORDER BY place) FILTER (notes IS NOT NULL) AS notes
FROM writes GROUP BY dataset_id, model_name, metric_name, prediction_length, context_window, dataset_split
