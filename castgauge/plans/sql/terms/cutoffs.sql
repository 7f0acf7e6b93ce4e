SELECT * EXCLUDE (n, start),
    (try_cast(initial_cutoff AS BIGINT) + n * window_idx)::INT AS cutoff_index,
    CASE
        WHEN window_idx = 0 THEN start
        WHEN window_step_size LIKE '%h' THEN start + to_hours(n * window_idx)
        WHEN window_step_size LIKE '%D' THEN start + to_days(n * window_idx)
        ELSE last_day(date_trunc('month', start + INTERVAL 1 DAY) + to_months(n * window_idx - 1)) + start::TIME
    END AS cutoff_time
FROM (
    SELECT *, unnest(range(num_windows))::INT AS window_idx, try_cast(initial_cutoff AS TIMESTAMP) AS start,
        regexp_extract(window_step_size, '\d+')::INT AS n
    FROM eval_tasks)
