-- uses: slots
SELECT task_id, window_idx, if(len(target) = 1, series_id, series_id || '_' || target_name) AS unique_id,
    timestamps[i] AS ds, i > cut AS is_future, past[i - past_from + 1] AS y,
    if('price' IN visible, price[i], NULL) AS price,
    if('temperature' IN visible, temperature[i], NULL) AS temperature,
    if('holiday' IN visible, holiday[i], NULL) AS holiday,
    if('region' IN static_columns, region, NULL) AS region,
    if('capacity' IN static_columns, capacity, NULL) AS capacity
FROM (
    SELECT *, known_dynamic_columns || if(i > cut, [], past_dynamic_columns) AS visible
    FROM (SELECT *, unnest(generate_series(greatest(past_from, cut - 999), cut + horizon)) AS i FROM slots))
