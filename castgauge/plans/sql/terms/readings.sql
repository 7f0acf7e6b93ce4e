SELECT DISTINCT ON (dataset_id, item_id, ts)
    * REPLACE (if(isnan(demand), NULL, demand) AS demand, if(isnan(price), NULL, price) AS price)
FROM observations WHERE item_id IS NOT NULL AND ts IS NOT NULL ORDER BY obs_id DESC
