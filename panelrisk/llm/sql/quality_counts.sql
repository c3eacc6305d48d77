-- The columns of quality_verdicts that do not depend on the classifier.
WITH worded AS (
    SELECT
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
),
windows AS (
    SELECT
        doc_id,
        unnest(generate_series(1, len(words) - 2)) AS first,
        unnest([words[start:start + 2] FOR start IN generate_series(1, len(words) - 2)]) AS three
    FROM worded
),
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
covered AS (SELECT DISTINCT doc_id, unnest([first, first + 1, first + 2]) FROM repeated),
counted AS (SELECT doc_id, count(*) AS covered_words FROM covered GROUP BY doc_id)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered_words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded
LEFT JOIN counted USING (doc_id)
