-- uses: cutoffs, sound
SELECT *, greatest(cut - coalesce(max_context_length, cut), 0) + 1 AS past_from
FROM (
    SELECT *,
        CASE
            WHEN cutoff_index IS NULL THEN len([t FOR t IN timestamps IF t <= cutoff_time])
            WHEN cutoff_index < 0 THEN greatest(len(timestamps) + cutoff_index, 0)
            ELSE least(cutoff_index, len(timestamps))
        END::INT AS cut
    FROM cutoffs JOIN sound USING (dataset_id))
WHERE cut >= min_context_length AND len(timestamps) - cut >= horizon
