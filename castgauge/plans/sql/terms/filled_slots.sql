-- uses: slots
-- Slots with their gap-filled past, and the seasonal naive forecast from it.
SELECT *,
    [if(len(filled) < seasonality, filled[-1], filled[k % seasonality - seasonality]) FOR k IN range(horizon)]
        AS baseline
FROM slots
JOIN (
    SELECT task_id, window_idx, series_id, target_name, list(coalesce(carried, 0) ORDER BY i) AS filled
    FROM (
        SELECT *, last_value(v IGNORE NULLS) OVER (PARTITION BY task_id, window_idx, series_id, target_name ORDER BY i)
            AS carried
        FROM (
            SELECT task_id, window_idx, series_id, target_name, unnest(past) AS v, generate_subscripts(past, 1) AS i
            FROM slots))
    GROUP BY ALL) USING (task_id, window_idx, series_id, target_name)
