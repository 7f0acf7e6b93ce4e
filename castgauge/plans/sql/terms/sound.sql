-- The series with a key of their own, equally long lists and strictly rising timestamps, with NaN as null.
SELECT * REPLACE (
    [if(isnan(v), NULL, v) FOR v IN demand] AS demand,
    [if(isnan(v), NULL, v) FOR v IN visits] AS visits,
    [if(isnan(v), NULL, v) FOR v IN price] AS price,
    [if(isnan(v), NULL, v) FOR v IN temperature] AS temperature)
FROM (SELECT * FROM series QUALIFY count(*) OVER (PARTITION BY dataset_id, series_id) = 1)
WHERE len(demand) = len(timestamps) AND len(visits) = len(timestamps) AND len(price) = len(timestamps)
    AND len(temperature) = len(timestamps) AND len(holiday) = len(timestamps)
    AND timestamps = list_sort(list_distinct(timestamps))
