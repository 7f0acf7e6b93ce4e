-- uses: sound
SELECT dataset_id, series_id, (generate_subscripts(timestamps, 1) - 1)::INT AS position, unnest(timestamps) AS ts,
    unnest(demand) AS demand, unnest(visits) AS visits, unnest(price) AS price, unnest(temperature) AS temperature,
    unnest(holiday) AS holiday, region, capacity
FROM sound
