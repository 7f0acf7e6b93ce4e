-- uses: modal_gaps
SELECT dataset_id, s AS step_seconds, n_modal, n_gaps,
    CASE
        WHEN s < 60 THEN 's'
        WHEN s < 3600 THEN concat(nullif(floor(s / 60)::INT, 1), 'min')
        WHEN s < 86400 THEN concat(nullif(floor(s / 3600)::INT, 1), 'h')
        WHEN s < 7 * 86400 THEN concat(nullif(floor(s / 86400)::INT, 1), 'D')
        WHEN s < 32 * 86400 THEN 'W'
        WHEN s < 100 * 86400 THEN 'ME'
        WHEN s < 200 * 86400 THEN 'QE'
        ELSE 'YE'
    END AS frequency
FROM (SELECT *, micros / 1e6 AS s FROM modal_gaps)
