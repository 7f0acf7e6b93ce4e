-- uses: downloads
SELECT dataset_id, coalesce(overrides.target, 'demand') AS target_name, coalesce(overrides.horizon, 12) AS horizon,
    coalesce(overrides.seasonality, 1) AS seasonality, overrides.max_series
FROM datasets JOIN downloads USING (dataset_id)
WHERE status = 'failed' AND overrides IS NOT NULL AND dataset_id IN (SELECT dataset_id FROM series)
