-- uses: kept
SELECT task_id, window_idx, series_id,
    timestamps[past_from:cut] AS past_timestamps,
    timestamps[cut + 1:cut + horizon] AS future_timestamps,
    if('demand' IN target, demand[past_from:cut], NULL) AS past_demand,
    if('visits' IN target, visits[past_from:cut], NULL) AS past_visits,
    if('price' IN covariates, price[past_from:cut], NULL) AS past_price,
    if('temperature' IN covariates, temperature[past_from:cut], NULL) AS past_temperature,
    if('holiday' IN covariates, holiday[past_from:cut], NULL) AS past_holiday,
    if('price' IN known_dynamic_columns, price[cut + 1:cut + horizon], NULL) AS future_price,
    if('temperature' IN known_dynamic_columns, temperature[cut + 1:cut + horizon], NULL) AS future_temperature,
    if('holiday' IN known_dynamic_columns, holiday[cut + 1:cut + horizon], NULL) AS future_holiday,
    if('region' IN static_columns, region, NULL) AS region,
    if('capacity' IN static_columns, capacity, NULL) AS capacity
FROM (SELECT *, known_dynamic_columns || past_dynamic_columns AS covariates FROM kept)
