WITH papers AS (
    SELECT dataset_id, arg_min(p.publisher, ref_id) AS publisher, arg_min(p.organization, ref_id) AS organization,
        arg_min(p.pub_year, ref_id) AS pub_year
    FROM datasets JOIN publications p ON kind = 'paper' AND (
        contains(lower(paper_url), 'preprints.example/abs/' || lower(code))
        OR contains(lower(paper_url), 'preprints.example/pdf/' || lower(code)))
    GROUP BY ALL
), prefixes AS (
    SELECT dataset_id, arg_min(p.publisher, ref_id) AS publisher
    FROM datasets JOIN publications p ON kind = 'doi_prefix' AND contains(doi, code) GROUP BY ALL
)
SELECT * EXCLUDE (before), (publisher, organization, pub_year, doi) IS DISTINCT FROM before AS changed
FROM (
    SELECT dataset_id, coalesce(d.publisher, papers.publisher, prefixes.publisher) AS publisher,
        coalesce(d.organization, papers.organization) AS organization,
        coalesce(d.pub_year, papers.pub_year) AS pub_year,
        coalesce(d.doi, nullif(regexp_extract(paper_url, '^https?://doi\.example/(10\..*?)\s*$', 1), '')) AS doi,
        (d.publisher, d.organization, d.pub_year, d.doi) AS before
    FROM datasets d LEFT JOIN papers USING (dataset_id) LEFT JOIN prefixes USING (dataset_id))
