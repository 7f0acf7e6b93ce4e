-- uses: filled_slots
SELECT task_id, window_idx, series_id, target_name, [c[-1] FOR k IN range(horizon)] AS naive,
    [
        if(len(c) = 1, c[-1], coalesce(nullif(c[-1] + k * (c[-1] - c[1]) / (len(c) - 1), 'nan'::DOUBLE), 0))
        FOR k IN generate_series(1, horizon)
    ] AS drift
FROM (SELECT *, filled[greatest(len(filled) - 999, 1):] AS c FROM filled_slots)
