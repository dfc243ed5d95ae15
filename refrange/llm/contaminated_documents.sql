-- Every stretch of every document is looked up among the windows of the benchmark.
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE kind = 'item' AND len(words) > 0
), stretches AS (
    SELECT kind, id, width, unnest(range(len(words) - width + 1)) AS place, unnest(list_transform(
        range(len(words) - width + 1), lambda skip: array_to_string(words[skip + 1:skip + width], ' '))) AS passage
    FROM split JOIN widths ON kind = 'document' OR width = least(len(words), 10)
), hits AS (
    SELECT found.id, item.id::VARCHAR AS item_id, unnest(range(found.place, found.place + found.width)) AS word
    FROM stretches AS found JOIN stretches AS item USING (passage)
    WHERE found.kind = 'document' AND item.kind = 'item'
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE kind = 'document'
GROUP BY id
