-- uses: latest_predictions
SELECT DISTINCT ON (prediction_id, requested_percent) prediction_id, requested_percent, entry.level,
    [if(isnan(v), NULL, v) FOR v IN entry.forecast] AS forecast
FROM (
    SELECT *, unnest([5, 25, 50, 75, 95]) AS requested_percent
    FROM (
        SELECT prediction_id, unnest(quantiles) AS entry, generate_subscripts(quantiles, 1) AS i
        FROM latest_predictions))
WHERE NOT isnan(entry.level)
ORDER BY round(abs(entry.level - requested_percent / 100), 9), entry.level, i
