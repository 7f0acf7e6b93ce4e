-- uses: steps
SELECT task_id, model_name, window_idx, target_name, count(DISTINCT series_id) AS n_series,
    avg(abs(e) / a) FILTER (isfinite(e / a)) AS mase,
    sqrt(avg(e * e / s) FILTER (isfinite(e * e / s))) AS rmsse,
    avg(abs(e) / greatest(a, 1)) FILTER (a IS NOT NULL AND isfinite(e)) AS mase_floored
FROM steps WHERE submitted GROUP BY ALL
