-- uses: usable, filled_slots
-- One row per forecast step, of the submitted forecasts and of the baseline. Missing actual values are NaN.
SELECT *, y - f AS e,
    list_avg([
        2 * abs((y - by_level[j][k]) * ((y <= by_level[j][k])::INT - quantile_levels[j]))
        FOR j IN range(1, len(quantile_levels) + 1)]) AS loss
FROM (
    SELECT *, coalesce(unnest(actual), 'nan') AS y, unnest(forecast) AS f, generate_subscripts(actual, 1) AS k
    FROM (
        SELECT true AS submitted, model_name, forecast, by_level,
            task_id, window_idx, series_id, target_name, actual, a, s, quantile_levels
        FROM usable
        UNION ALL
        SELECT false, 'seasonal_naive', baseline, [baseline FOR level IN quantile_levels],
            task_id, window_idx, series_id, target_name, actual, a, s, quantile_levels
        FROM filled_slots))
