-- With the columns that detection is meant to find in this table.
SELECT station AS series_id, target_name, list(read_on ORDER BY read_on, line_id) AS timestamps,
    list(nullif(amount, 'nan'::DOUBLE) ORDER BY read_on, line_id) AS target
FROM (
    SELECT *, unnest(['load_kw', 'pulses']) AS target_name, unnest([load_kw, pulses::DOUBLE]) AS amount
    FROM meter_export)
WHERE station IS NOT NULL AND read_on IS NOT NULL
GROUP BY ALL
