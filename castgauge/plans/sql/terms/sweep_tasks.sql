-- uses: entries
SELECT dataset_id, [96, 48, 24, 24, 14, 8, 12, 8, 1, 12][word] AS horizon,
    [96, 48, 24, 24, 7, 1, 12, 4, 1, 1][word] AS seasonality
FROM (
    SELECT dataset_id, list_position([
        contains(lower(homepage), w) OR contains(lower(title), w)
        FOR w IN ['15min', '30min', 'hourly', '1h', 'daily', 'weekly', 'monthly', 'quarterly', 'yearly', '']], true)
        AS word
    FROM entries WHERE waiting AND dataset_id IN (SELECT dataset_id FROM series))
