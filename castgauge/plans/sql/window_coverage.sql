-- uses: kept
SELECT task_id, window_idx, count(length) AS n_kept, coalesce(min(n_sound), 0) - n_kept AS n_dropped,
    min(length)::INT AS min_past, median(length) AS median_past, count(*) FILTER (length > 4 * horizon) AS n_tunable,
    n_tunable >= least(10, greatest(1, n_kept // 10)) AS can_tune
FROM cutoffs
LEFT JOIN (SELECT dataset_id, count(*) AS n_sound FROM sound GROUP BY ALL) USING (dataset_id)
LEFT JOIN (SELECT task_id, window_idx, cut - past_from + 1 AS length FROM kept) USING (task_id, window_idx)
GROUP BY task_id, window_idx
