WITH shapes AS (
    SELECT dataset_id, series_id, timestamps AS ts,
        [len(demand), len(visits), len(price), len(temperature), len(holiday)] AS lengths,
        list_unique([t::TIME FOR t IN timestamps]) = 1 AS one_time_of_day
    FROM series
), problems AS (
    SELECT dataset_id, series_id, unnest([
        if(count(*) OVER (PARTITION BY dataset_id, series_id) > 1, 'duplicate_id', NULL),
        if(list_count(lengths) < 5, 'null_list', NULL),
        if(len([n FOR n IN lengths IF n <> len(ts)]) > 0, 'unequal_length', NULL),
        CASE
            WHEN ts IS DISTINCT FROM list_sort(list_distinct(ts)) THEN 'unordered'
            WHEN len(ts) < 3 THEN 'too_short'
            WHEN list_unique([epoch_us(ts[i + 1]) - epoch_us(ts[i]) FOR i IN range(1, len(ts))]) = 1 THEN NULL
            WHEN ts = [d FOR d IN generate_series(ts[1], ts[-1], INTERVAL 1 DAY) IF isodow(d) <= 5] THEN NULL
            WHEN one_time_of_day
                AND (list_bool_and([day(t) = 1 FOR t IN ts]) OR list_bool_and([t::DATE = last_day(t) FOR t IN ts]))
                AND list_unique([date_diff('month', ts[i], ts[i + 1]) FOR i IN range(1, len(ts))]) = 1 THEN NULL
            ELSE 'irregular'
        END]) AS problem
    FROM shapes
)
SELECT *, count(*) AS n_rows FROM problems WHERE problem IS NOT NULL GROUP BY ALL
