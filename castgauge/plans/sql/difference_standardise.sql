-- uses: filled_readings
WITH differences AS (
    SELECT dataset_id, item_id, ts, nullif(y - lag(y) OVER item, 'nan'::DOUBLE) AS diff_1,
        nullif(y - lag(y, 7) OVER item, 'nan'::DOUBLE) AS diff_7
    FROM filled_readings WINDOW item AS (PARTITION BY dataset_id, item_id ORDER BY ts)
), items AS (
    SELECT dataset_id, item_id, nullif(avg(diff_7), 'nan'::DOUBLE) AS centre,
        if(bool_or(isinf(diff_7)), NULL, stddev_pop(diff_7) FILTER (isfinite(diff_7))) AS deviation
    FROM differences GROUP BY dataset_id, item_id
)
SELECT dataset_id, item_id, ts, diff_1, diff_7,
    nullif(diff_1 - lag(diff_1, 7) OVER (PARTITION BY dataset_id, item_id ORDER BY ts), 'nan'::DOUBLE) AS diff_1_7,
    centre, if(deviation < 1e-9, 1, deviation) AS spread, nullif((diff_7 - centre) / spread, 'nan'::DOUBLE) AS scaled
FROM differences JOIN items USING (dataset_id, item_id)
