-- uses: ranked
WITH versions AS (
    SELECT *, regexp_full_match(lib_version, '\d+(\.\d+)*((a|b|rc)\d+)?') AS readable,
        try_cast(string_split(regexp_replace(lib_version, '(\.0+)*((a|b|rc)\d+)?$', ''), '.') AS HUGEINT[]) AS release
    FROM latest_summaries
)
FROM (
    SELECT summary_id, unnest([
        if(readable, NULL, 'bad_version'),
        if(readable AND (release < [0, 6] OR release = [0, 6] AND lib_version ~ '.*[a-c].*'), 'old_version', NULL),
        if(setup_id IN (SELECT setup_id FROM ranked), NULL, 'no_baseline'),
        if(count(DISTINCT num_forecasts) OVER (PARTITION BY setup_id) = 1, NULL, 'count_conflict')]) AS problem,
        model_name
    FROM versions)
WHERE problem IS NOT NULL
UNION
SELECT summary_id, 'superseded', model_name FROM summaries ANTI JOIN latest_summaries USING (summary_id)
