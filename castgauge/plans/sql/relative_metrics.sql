-- uses: steps
SELECT task_id, model_name, window_idx, target_name, count(DISTINCT series_id) AS n_series,
    avg(abs(e / y)) FILTER (isfinite(e / y)) AS mape,
    avg(2 * abs(e) / (abs(y) + abs(f))) FILTER (isfinite(e / (abs(y) + abs(f)))) AS smape,
    sqrt(avg(CASE
        WHEN isnan(y) OR y < -1 OR f < -1 OR (y = -1 AND f = -1) THEN NULL
        WHEN y = -1 OR f = -1 THEN 'inf'::DOUBLE
        ELSE pow(ln(1 + y) - ln(1 + f), 2)
    END)) AS rmsle
FROM steps WHERE submitted GROUP BY ALL
