-- uses: steps
SELECT task_id, model_name, window_idx, target_name, count(DISTINCT series_id) AS n_series,
    avg(loss) FILTER (NOT isnan(y)) AS mql,
    nullif(mql / greatest(avg(abs(y)) FILTER (NOT isnan(y)), 1), 'nan'::DOUBLE) AS wql,
    avg(loss / a) FILTER (isfinite(loss / a)) AS scaled_ql
FROM steps WHERE submitted AND len(quantile_levels) > 0 GROUP BY task_id, model_name, window_idx, target_name
