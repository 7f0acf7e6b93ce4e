-- uses: entries
SELECT dataset_id, row_number() OVER (ORDER BY tier, dataset_id) - 1 AS position, unified_id AS task_name, tier,
    local_path, [60, 96, 24, 7, 4, 12, 4, 1, 12][word] AS horizon,
    [60, 96, 24, 7, 52, 12, 4, 1, 1][word] AS seasonality, 'MASE' AS eval_metric
FROM (
    SELECT *, list_position([
        contains(regexp_replace(lower(coalesce(temporal_resolution, '')), '[- ]', '_', 'g'), w)
        FOR w IN ['minutely', '15_minutes', 'hourly', 'daily', 'weekly', 'monthly', 'quarterly', 'yearly', '']], true)
        AS word
    FROM entries WHERE active AND status = 'success' AND local_path IS NOT NULL)
