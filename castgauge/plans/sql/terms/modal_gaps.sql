-- uses: readings
SELECT DISTINCT ON (dataset_id) dataset_id, micros, count(*) AS n_modal,
    (sum(count(*)) OVER (PARTITION BY dataset_id))::BIGINT AS n_gaps
FROM (
    SELECT dataset_id, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY dataset_id, item_id ORDER BY ts)) AS micros
    FROM readings)
WHERE micros IS NOT NULL GROUP BY dataset_id, micros ORDER BY n_modal DESC, micros
