-- uses: sound
WITH spacing AS (
    SELECT dataset_id, series_id, len(ts) AS n,
        list_distinct([epoch(ts[i + 1] - ts[i]) FOR i IN range(1, len(ts))]) AS gaps,
        list_distinct([date_diff('month', ts[i], ts[i + 1]) FOR i IN range(1, len(ts))]) AS months,
        list_unique([t::TIME FOR t IN ts]) = 1
            AND (list_bool_and([day(t) = 1 FOR t IN ts]) OR list_bool_and([t::DATE = last_day(t) FOR t IN ts]))
            AS on_edges,
        ts = [d FOR d IN generate_series(ts[1], ts[-1], INTERVAL 1 DAY) IF isodow(d) <= 5] AS on_weekdays
    FROM (SELECT *, timestamps AS ts FROM sound)
), units AS (
    SELECT *, CASE
        WHEN n < 3 THEN NULL
        WHEN on_edges AND len(months) = 1
            THEN CASE 0 WHEN months[1] % 12 THEN 'year' WHEN months[1] % 3 THEN 'quarter' ELSE 'month' END
        WHEN len(gaps) = 1 THEN CASE 0
            WHEN gaps[1] % 604800 THEN 'week' WHEN gaps[1] % 86400 THEN 'day' WHEN gaps[1] % 3600 THEN 'hour'
            WHEN gaps[1] % 60 THEN 'minute' WHEN gaps[1] % 1 THEN 'second' END
        WHEN on_weekdays THEN 'weekday'
    END AS unit
    FROM spacing
)
SELECT dataset_id, series_id, unit,
    coalesce(
        months[1] / MAP {'year': 12, 'quarter': 3, 'month': 1}[unit],
        gaps[1] / MAP {'week': 604800, 'day': 86400, 'hour': 3600, 'minute': 60, 'second': 1}[unit],
        MAP {'weekday': 1}[unit])::BIGINT AS multiple,
    coalesce(
        86400 * MAP {'year': 365.25, 'quarter': 90, 'month': 30, 'weekday': 1}[unit],
        if(unit IS NULL, NULL, gaps[1]))::BIGINT AS step_seconds,
    coalesce(
        MAP {'year': 4, 'quarter': 4, 'month': 12, 'week': 52, 'day': 365, 'weekday': 365}[unit],
        if(unit IS NULL, NULL, greatest(round_even(86400 / gaps[1], 0), 1)))::INT AS seasonal_period,
    CASE WHEN unit IN ('year', 'quarter') THEN 2 WHEN unit IN ('month', 'week') THEN 1 WHEN unit IS NOT NULL THEN 0 END
        AS frequency_class,
    series_id = min(series_id) OVER (PARTITION BY dataset_id) AS sets_dataset
FROM units
