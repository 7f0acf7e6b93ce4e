-- uses: sound
WITH points AS (
    SELECT dataset_id, series_id, unnest(timestamps) AS ts, unnest(demand) AS v
    FROM sound
    WHERE list_min([timestamps[i + 1] - timestamps[i] FOR i IN range(1, len(timestamps))]) <= INTERVAL 1 DAY
), periods AS (
    SELECT dataset_id, series_id, resolution, label::TIMESTAMP AS label, avg(v) AS mean
    FROM (
        SELECT *, unnest(['weekly', 'monthly']) AS resolution,
            unnest([date_trunc('week', ts)::DATE + 6, last_day(ts)]) AS label
        FROM points)
    GROUP BY ALL
)
SELECT dataset_id, series_id, resolution, list(label ORDER BY label) AS timestamps, list(mean ORDER BY label) AS target
FROM periods WHERE NOT isnan(mean) GROUP BY ALL HAVING count(*) >= if(resolution = 'weekly', 104, 24)
