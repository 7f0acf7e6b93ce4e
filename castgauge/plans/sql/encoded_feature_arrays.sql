-- uses: kept
WITH named AS (
    SELECT *, if(feature IN known_dynamic_columns, 'known', 'past') AS role
    FROM (SELECT *, unnest(['price', 'temperature', 'holiday']) AS feature FROM kept)
    WHERE feature IN known_dynamic_columns OR feature IN past_dynamic_columns
), cells AS (
    SELECT task_id, window_idx, series_id, feature, role, i,
        CASE
            WHEN feature = 'price' THEN price[i]
            WHEN feature = 'temperature' THEN temperature[i]
            WHEN holiday[i] IS NULL THEN -1
            ELSE dense_rank() OVER (PARTITION BY task_id, window_idx, feature ORDER BY holiday[i] NULLS LAST) - 1
        END::FLOAT AS value
    FROM (SELECT *, unnest(generate_series(past_from, cut + if(role = 'known', horizon, 0))) AS i FROM named)
)
SELECT task_id, window_idx, series_id, feature, role, list(value ORDER BY i) AS feature_values FROM cells GROUP BY ALL
