-- Each document's word, symbol and repeat counts, and whether they fail the base quality rules.
WITH texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no,
        doc_id,
        coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT
        row_no,
        unnest(range(1, len(words) - 1)) AS start,
        unnest([words[i] || ' ' || words[i + 1] || ' ' || words[i + 2] FOR i IN range(1, len(words) - 1)]) AS spelled
    FROM texts
),
repeats AS (
    SELECT row_no, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, spelled) > 1), range(3) AS steps (step)
    GROUP BY row_no
),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
    len(words) < 50 OR 100 * coalesce(repeats.n_repeat_words, 0) > 50 * len(words) AS base_failed
FROM lined LEFT JOIN repeats USING (row_no)
