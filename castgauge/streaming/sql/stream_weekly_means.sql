-- uses: readings
SELECT dataset_id, item_id, date_trunc('week', ts)::TIMESTAMP + INTERVAL 6 DAY AS week_end, count(*) AS n_values,
    nullif(avg(demand), 'nan'::DOUBLE) AS mean_demand
FROM readings WHERE demand IS NOT NULL GROUP BY dataset_id, item_id, week_end
