-- uses: sound
SELECT dataset_id, series_id || unnest(['_demand', '_visits']) AS series_id, timestamps,
    unnest([demand, visits]) AS target, price, temperature, holiday, region, capacity
FROM sound
