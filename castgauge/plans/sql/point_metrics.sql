-- uses: steps
SELECT * EXCLUDE (size), sqrt(mse) AS rmse, nullif(mae / size, 'nan'::DOUBLE) AS wape,
    nullif(mae / greatest(size, 1), 'nan'::DOUBLE) AS wape_floored
FROM (
    SELECT task_id, model_name, window_idx, target_name, count(DISTINCT series_id) AS n_series,
        avg(abs(e)) FILTER (NOT isnan(y)) AS mae, avg(e * e) FILTER (NOT isnan(y)) AS mse,
        avg(abs(y)) FILTER (NOT isnan(y)) AS size
    FROM steps WHERE submitted GROUP BY ALL)
