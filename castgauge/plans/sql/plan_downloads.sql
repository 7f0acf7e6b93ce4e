-- uses: entries
WITH rules AS (
    SELECT *, '(?i)^https?://code\.example/([^/]+/[^/]+)/blob/(.+)' AS code,
        '(?i)^https?://preprints\.example/abs/(.+)' AS preprint,
        '^[^/?#]*//[^/?#]*|[?#].*' AS not_path,
        '(?i)\.(zip|tar|gz|bz2|xz|csv|parquet|h5|hdf5|pkl|pickle|json|jsonl|tsv|arrow|feather)$' AS direct
    FROM entries WHERE waiting
), addresses AS (
    SELECT dataset_id, content_disposition, not_path, CASE
        WHEN regexp_matches(regexp_replace(homepage, not_path, '', 'g'), direct) THEN [homepage, 'homepage']
        WHEN regexp_matches(homepage, code)
            THEN [regexp_replace(homepage, code, 'https://raw.code.example/\1/\2'), 'code_raw']
        WHEN regexp_matches(homepage, preprint)
            THEN [regexp_replace(homepage, preprint, 'https://preprints.example/pdf/\1'), 'preprint_pdf']
        WHEN regexp_matches(regexp_replace(paper_url, not_path, '', 'g'), direct) THEN [paper_url, 'paper_url']
        WHEN regexp_matches(paper_url, code)
            THEN [regexp_replace(paper_url, code, 'https://raw.code.example/\1/\2'), 'code_raw']
        ELSE [homepage, 'homepage']
    END AS found
    FROM rules
)
SELECT dataset_id, found[1] AS download_url, found[2] AS url_type,
    coalesce(
        url_decode(nullif(regexp_extract(content_disposition, $$(?i)filename\*?=["']?(UTF-8'')?([^"';\s]+)$$, 2), '')),
        nullif(string_split(regexp_replace(found[1], not_path, '', 'g'), '/')[-1], ''),
        left(md5(found[1]), 12) || '.bin') AS file_name
FROM addresses
