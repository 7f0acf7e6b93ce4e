-- uses: filled_readings
-- Running the recursion over the last 40 values is exact to double precision for values of like size.
SELECT dataset_id, item_id, ts, y,
    nullif(avg(y) OVER (item ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING), 'nan'::DOUBLE) AS rolling_mean,
    nullif(
        coalesce(
            sum(if(isinf(y), y, NULL)) OVER (item ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            list_reduce(
                list(y) OVER (item ROWS BETWEEN 40 PRECEDING AND 1 PRECEDING), lambda mean, v: 0.9 * v + 0.1 * mean)),
        'nan'::DOUBLE) AS weighted_mean
FROM filled_readings WINDOW item AS (PARTITION BY dataset_id, item_id ORDER BY ts)
