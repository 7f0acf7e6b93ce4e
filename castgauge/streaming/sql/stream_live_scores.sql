-- uses: readings, latest_forecast_rows
SELECT f.dataset_id, model_name, target_name, count(*) AS n_pairs, avg(abs(y - prediction)) AS mae,
    avg(pow(y - prediction, 2)) AS mse, sum(abs(y - prediction)) / nullif(sum(abs(y)), 0) AS wape
FROM latest_forecast_rows f
JOIN (SELECT *, unnest(['demand', 'visits']) AS target_name, unnest([demand, visits]) AS y FROM readings) r
    ON f.dataset_id = r.dataset_id AND ds = ts AND unique_id = item_id || '_' || target_name
WHERE isfinite(y) AND isfinite(prediction) GROUP BY f.dataset_id, model_name, target_name
