-- uses: filled_readings
WITH windows AS (
    SELECT *, len(raw) - 14 + 7 * window_idx AS cut
    FROM (
        SELECT dataset_id, item_id, list(demand ORDER BY ts) AS raw, list(y ORDER BY ts) AS filled,
            unnest([0, 1]) AS window_idx
        FROM filled_readings GROUP BY dataset_id, item_id)
), errors AS (
    SELECT dataset_id, item_id, window_idx, unnest(raw[cut + 1:cut + 7]) AS y,
        unnest([abs(raw[cut + k] - filled[if(cut < 7, cut, cut - 7 + k)]) FOR k IN generate_series(1, 7)]) AS e,
        list_avg([nullif(abs(raw[i] - raw[i - 7]), 'nan'::DOUBLE) FOR i IN generate_series(8, cut)]) AS a
    FROM windows WHERE cut >= 1
)
SELECT dataset_id, window_idx, count(DISTINCT item_id) AS n_series, avg(e) FILTER (NOT isnan(e)) AS mae,
    nullif(mae / avg(abs(y)), 'nan'::DOUBLE) AS wape, avg(e / a) FILTER (isfinite(e / a)) AS mase
FROM errors GROUP BY dataset_id, window_idx
