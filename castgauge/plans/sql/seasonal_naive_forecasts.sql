-- uses: slots
SELECT task_id, window_idx, series_id, target_name,
    [past[if(len(past) < m, -1, k % m - m)] FOR k IN range(horizon)] AS strict,
    [coalesce(clean[if(len(clean) < m, -1, k % m - m)], 0) FOR k IN range(horizon)] AS cleaned,
    [coalesce(clean[if(len(clean) < m, k % greatest(len(clean), 1) + 1, k % m - m)], 0) FOR k IN range(horizon)]
        AS tiled
FROM (SELECT *, seasonality AS m, [v FOR v IN past IF isfinite(v)] AS clean FROM slots)
