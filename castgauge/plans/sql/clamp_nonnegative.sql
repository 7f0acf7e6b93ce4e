-- uses: usable
SELECT task_id, model_name, window_idx, series_id, target_name, nonnegative,
    len([v FOR v IN forecast || flatten(by_level) IF nonnegative AND v < 0])::INT AS n_clamped,
    [if(nonnegative AND v < 0, 0, v) FOR v IN forecast] AS forecast,
    [[if(nonnegative AND v < 0, 0, v) FOR v IN l] FOR l IN by_level] AS quantiles
FROM (SELECT *, len([v FOR v IN past IF v < 0]) = 0 AS nonnegative FROM usable)
