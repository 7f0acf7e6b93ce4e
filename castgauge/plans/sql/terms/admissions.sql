-- uses: entries
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY tier, dataset_id) AS place, dataset_id, tier,
        coalesce(content_length, 0) AS size_bytes, 214748364800 AS budget
    FROM entries WHERE waiting
), walk AS (
    SELECT 0::BIGINT AS place, '' AS decision, 0::BIGINT AS used_bytes
    UNION ALL
    SELECT queue.place,
        CASE
            WHEN used_bytes >= budget THEN 'budget_exhausted'
            WHEN used_bytes + size_bytes > budget THEN 'too_large'
            ELSE 'admitted'
        END,
        used_bytes + if(used_bytes + size_bytes > budget, 0, size_bytes)
    FROM walk JOIN queue ON queue.place = walk.place + 1
)
SELECT dataset_id, tier, size_bytes, decision, used_bytes FROM queue JOIN walk USING (place)
