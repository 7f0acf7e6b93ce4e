-- uses: entries
SELECT dataset_id, segments[1] || '/' || segments[2] AS repo, config,
    coalesce(config IN ('corpus_mix', 'corpus_synth'), false) AS blocked,
    coalesce(overrides.target, 'target') AS target_name,
    coalesce(overrides.horizon, [144, 96, 48, 24, 14, 8, 12, 8, 1][ending], 12) AS horizon,
    coalesce(overrides.seasonality, [144, 96, 48, 24, 7, 1, 12, 4, 1][ending], 1) AS seasonality,
    overrides.max_series
FROM (
    SELECT *, list_position(
        [ends_with(upper(config), e) FOR e IN ['10T', '15T', '30T', '1H', '1D', '1W', '1M', '1Q', '1Y']], true)
        AS ending
    FROM (
        SELECT *, string_split(rtrim(regexp_extract(homepage, 'hub\.example/datasets/(.*)', 1), '/'), '/') AS segments,
            if(len(segments) > 2, segments[-1], NULL) AS config
        FROM entries WHERE waiting))
WHERE len(segments) >= 2
