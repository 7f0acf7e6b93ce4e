-- The base counts and the base rules of the quality verdicts.
SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents))
LEFT JOIN (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (
        SELECT doc_id, unnest(range(first_word, first_word + 3)) AS place
        FROM (
            SELECT * FROM (
                SELECT doc_id, unnest(range(1, len(words) - 1)) AS first_word,
                    unnest([words[i] || ' ' || words[i + 1] || ' ' || words[i + 2] FOR i IN range(1, len(words) - 1)])
                        AS phrase
                FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents))
            QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1))
    GROUP BY doc_id
) USING (doc_id)
