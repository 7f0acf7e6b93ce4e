SELECT dedup_action, column_name, count(*) FILTER (filled) AS n_filled, count(*) FILTER (NOT filled) AS n_null
FROM (
    SELECT dedup_action, unnest(['publisher', 'organization', 'pub_year', 'doi']) AS column_name,
        unnest([publisher IS NOT NULL, organization IS NOT NULL, pub_year IS NOT NULL, doi IS NOT NULL]) AS filled
    FROM datasets)
GROUP BY ALL
