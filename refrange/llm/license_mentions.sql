-- The plain names of licences in each document.
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, place, CASE
        WHEN words[place + 1:place + 2] = ['mit', 'license'] THEN 'mit'
        WHEN words[place + 1:place + 2] = ['apache', 'license'] THEN 'apache'
        WHEN words[place + 1:place + 3] = ['general', 'public', 'license'] THEN 'gpl' END AS label
    FROM (SELECT *, unnest(range(len(words))) AS place FROM split WHERE list_contains(words, 'license'))
)
SELECT doc_id, len(any_value(words)) AS n_words, count(label) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id
