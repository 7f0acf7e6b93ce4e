-- uses: kept
SELECT *, list_avg([abs(d) FOR d IN diffs]) AS a, list_avg([d * d FOR d IN diffs]) AS s
FROM (
    SELECT *,
        [d FOR d IN [past[i + seasonality] - past[i] FOR i IN range(1, len(past))] IF NOT isnan(d)] AS diffs
    FROM (
        SELECT * EXCLUDE (demand, visits),
            if(target_name = 'demand', demand, visits)[past_from:cut] AS past,
            if(target_name = 'demand', demand, visits)[cut + 1:cut + horizon] AS actual
        FROM (SELECT *, unnest(list_intersect(target, ['demand', 'visits'])) AS target_name FROM kept)))
