SELECT dataset_id, if(canonical_id IS NULL, dedup_action, 'SKIP') AS dedup_action, canonical_id,
    if(canonical_id IS NULL, NULL, 'SKIP_SAME_PAPER') AS reason
FROM (
    SELECT m.dataset_id, m.dedup_action,
        coalesce(
            max(c.dataset_id) FILTER (contains(c.source_name, 'suite_') OR contains(c.source_name, 'curated/')),
            min(c.dataset_id)) AS canonical_id
    FROM datasets m
    LEFT JOIN (FROM datasets WHERE dedup_action = 'KEEP' AND NOT contains(title, '(Mirror)')) c ON lower(c.title)
        = lower(regexp_replace(replace(replace(m.title, ' (Mirror)', ''), '(Mirror)', ''), '^\s+|\s+$', '', 'g'))
    WHERE contains(m.title, '(Mirror)') GROUP BY ALL)
