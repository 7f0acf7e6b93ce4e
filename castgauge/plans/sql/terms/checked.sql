-- uses: latest_predictions, slots
SELECT *,
    CASE
        WHEN horizon IS NULL THEN 'no_slot'
        WHEN len([e FOR e IN entries IF len(e) = 1]) < len(quantile_levels) THEN 'bad_levels'
        WHEN len([l FOR l IN [forecast] || by_level IF len(l) = horizon]) <= len(quantile_levels) THEN 'wrong_length'
        WHEN len([v FOR v IN forecast || flatten(by_level) IF v IS NULL OR NOT isfinite(v)]) > 0 THEN 'not_finite'
    END AS problem
FROM (
    SELECT *, [e[1].forecast FOR e IN entries] AS by_level
    FROM (
        SELECT *, [[q FOR q IN quantiles IF q.level = wanted] FOR wanted IN quantile_levels] AS entries
        FROM latest_predictions LEFT JOIN slots USING (task_id, window_idx, series_id, target_name)))
