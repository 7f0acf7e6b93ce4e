-- uses: readings
SELECT *, coalesce(last_value(demand IGNORE NULLS) OVER item, 0) AS y, row_number() OVER item - 1 AS t,
    count(*) OVER (PARTITION BY dataset_id, item_id) AS n
FROM readings WINDOW item AS (PARTITION BY dataset_id, item_id ORDER BY ts)
