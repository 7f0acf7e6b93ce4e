-- uses: steps
SELECT task_id, model_name, window_idx, target_name, count(DISTINCT series_id) AS n_series,
    avg(-e) FILTER (isfinite(y)) AS bias, median(abs(e)) FILTER (isfinite(y)) AS median_ae
FROM steps WHERE submitted GROUP BY ALL
