-- uses: usable
SELECT task_id, window_idx, series_id, target_name, len(points)::INT AS n_models,
    [list_median([p[k] FOR p IN points]) FOR k IN generate_series(1, horizon)] AS forecast,
    [
        [list_median([q[j][k] FOR q IN levels]) FOR k IN generate_series(1, horizon)]
        FOR j IN generate_series(1, len(quantile_levels))
    ] AS quantiles
FROM (
    SELECT task_id, window_idx, series_id, target_name, horizon, quantile_levels, list(forecast) AS points,
        list(by_level) AS levels
    FROM usable GROUP BY ALL)
