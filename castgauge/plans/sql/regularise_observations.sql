-- uses: modal_gaps
WITH spans AS (
    SELECT dataset_id, item_id, micros, min(ts) AS first_ts, max(ts) AS last_ts
    FROM readings JOIN modal_gaps USING (dataset_id) GROUP BY ALL
), grid AS (
    SELECT dataset_id, item_id, last_ts, unnest(CASE
        WHEN micros / 86400e6 NOT BETWEEN 28 AND 31 THEN generate_series(first_ts, last_ts, to_microseconds(micros))
        ELSE [
            if(first_ts::DATE = last_day(first_ts), last_day(t) + first_ts::TIME, t)
            FOR t IN [first_ts + to_months(k::INT) FOR k IN generate_series(date_diff('month', first_ts, last_ts))]]
    END) AS ts
    FROM spans
)
SELECT dataset_id, item_id, ts, demand, obs_id IS NULL AS added
FROM readings FULL JOIN (FROM grid WHERE ts <= last_ts) USING (dataset_id, item_id, ts)
