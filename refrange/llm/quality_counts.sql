-- The counts of the quality rules that need no vocabulary.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along AS three
    FROM numbered WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) AS steps(step)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM split)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(duplicates, 0) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id) LEFT JOIN lines USING (doc_id)
