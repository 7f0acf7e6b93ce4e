-- uses: latest_forecast_rows
SELECT * REPLACE (if(len(demand) = 6, demand, NULL) AS demand, if(len(visits) = 6, visits, NULL) AS visits)
FROM (
    SELECT dataset_id, model_name, left(unique_id, -7) AS item_id, cutoff,
        list(value ORDER BY ds) FILTER (ends_with(unique_id, '_demand')) AS demand,
        list(value ORDER BY ds) FILTER (ends_with(unique_id, '_visits')) AS visits
    FROM (SELECT *, coalesce(if(isnan(prediction), NULL, prediction), 0) AS value FROM latest_forecast_rows)
    WHERE right(unique_id, 7) IN ('_demand', '_visits') GROUP BY ALL)
