-- uses: filled_readings
SELECT dataset_id, item_id, ts, demand IS NULL AS was_missing, y AS demand_zero,
    coalesce(
        last_value(demand IGNORE NULLS) OVER (PARTITION BY dataset_id, item_id ORDER BY ts),
        arg_min(demand, ts) OVER (PARTITION BY dataset_id, item_id),
        0) AS demand_backfilled,
    coalesce(holiday, '_NA_') AS holiday
FROM filled_readings
