-- uses: filled_slots
WITH folds AS (
    SELECT *, unnest(range(horizon)) AS k
    FROM (
        SELECT task_id, horizon, seasonality, filled, len(filled) - unnest([3, 2, 1]) * horizon AS n
        FROM filled_slots WHERE window_idx = 0 AND len(filled) > 4 * horizon)
), errors AS (
    SELECT task_id, place, avg(error) FILTER (isfinite(error)) AS mean_error
    FROM (
        SELECT task_id, unnest([1, 2, 3]) AS place, abs(filled[n + k + 1] - unnest([
            filled[if(n < seasonality, n, n - seasonality + k % seasonality + 1)],
            filled[n],
            filled[n] + (k + 1) * (filled[n] - filled[1]) / (n - 1)])) AS error
        FROM folds)
    GROUP BY ALL
)
SELECT task_id, ['seasonal_naive', 'naive', 'drift'][place] AS candidate, if(enough, mean_error, NULL) AS error,
    row_number() OVER (PARTITION BY task_id ORDER BY round(error, 9) NULLS LAST, place) = 1 AS chosen
FROM (
    SELECT task_id, unnest([1, 2, 3]) AS place,
        count(*) FILTER (len(past) > 4 * horizon) >= least(10, greatest(1, count(*) // 10)) AS enough
    FROM filled_slots WHERE window_idx = 0 GROUP BY task_id)
LEFT JOIN errors USING (task_id, place)
