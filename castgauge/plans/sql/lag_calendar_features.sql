-- uses: filled_readings
WITH chosen AS (
    SELECT dataset_id,
        [k FOR k IN [1, 2, 3, 4, 5, 6, 7, 14, 21, 28] IF k <= greatest(1, room - 10)][:if(room < 30, 5, 10)] AS lags
    FROM (SELECT dataset_id, floor(median(n)) - 7 AS room FROM filled_readings WHERE t = 0 GROUP BY ALL)
)
SELECT dataset_id, item_id, ts, t AS running_index, y, lags, [recent[-k - 1] FOR k IN lags] AS lag_values,
    hour(ts)::INT AS hour_of_day, (isodow(ts) - 1)::INT AS day_of_week, day(ts)::INT AS day_of_month,
    month(ts)::INT AS month_of_year, price, coalesce(first_region, '_NA_') AS region
FROM (
    SELECT *, list(y) OVER (item ROWS 28 PRECEDING) AS recent, first_value(region) OVER item AS first_region
    FROM filled_readings WINDOW item AS (PARTITION BY dataset_id, item_id ORDER BY ts))
JOIN chosen USING (dataset_id)
