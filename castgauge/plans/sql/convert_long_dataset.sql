-- uses: readings
SELECT dataset_id, item_id AS series_id, list(ts ORDER BY ts) AS timestamps, list(demand ORDER BY ts) AS demand,
    list(visits::DOUBLE ORDER BY ts) AS visits, list(price ORDER BY ts) AS price, list(holiday ORDER BY ts) AS holiday,
    arg_min_null(region, ts) AS region, arg_min_null(capacity, ts) AS capacity
FROM readings GROUP BY ALL
