-- uses: sweep_tasks, retry_tasks, sound
WITH chosen AS (
    SELECT 'sweep' AS job, dataset_id, series_id, horizon, seasonality, demand AS v
    FROM sweep_tasks JOIN sound USING (dataset_id)
    WHERE dataset_id NOT IN (SELECT dataset_id FROM series ANTI JOIN sound USING (dataset_id, series_id))
    UNION ALL
    SELECT 'retry', dataset_id, series_id, horizon, seasonality,
        CASE target_name WHEN 'demand' THEN demand WHEN 'visits' THEN visits END
    FROM retry_tasks JOIN sound USING (dataset_id)
    QUALIFY max_series IS NULL OR row_number() OVER (PARTITION BY dataset_id ORDER BY series_id) <= max_series
), split AS (
    SELECT *, [x FOR x IN v[:-horizon - 1] IF isfinite(x)] AS clean, unnest(range(horizon)) AS k,
        list_avg([
            nullif(abs(v[i] - v[i - seasonality]), 'nan'::DOUBLE) FOR i IN range(seasonality + 1, len(v) - horizon + 1)
        ]) AS a
    FROM chosen WHERE len(v) > horizon
)
SELECT job, dataset_id, count(DISTINCT series_id) AS n_series, avg(abs(e) / a) FILTER (isfinite(e / a)) AS mase,
    avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(mse) AS rmse
FROM (
    SELECT *, v[k - horizon] - coalesce(clean[if(len(clean) < seasonality, -1, k % seasonality - seasonality)], 0) AS e
    FROM split)
GROUP BY job, dataset_id
