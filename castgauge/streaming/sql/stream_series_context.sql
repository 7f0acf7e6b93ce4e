-- uses: readings
SELECT * EXCLUDE (clean), [coalesce(clean[if(len(clean) < 7, -1, k - 7)], 0) FOR k IN range(7)] AS forecast
FROM (
    SELECT dataset_id, item_id, max(ts) AS last_ts, list(demand ORDER BY ts) AS context,
        list(demand ORDER BY ts) FILTER (isfinite(demand)) AS clean
    FROM (FROM readings QUALIFY row_number() OVER (PARTITION BY dataset_id, item_id ORDER BY ts DESC) <= 1000)
    GROUP BY ALL)
