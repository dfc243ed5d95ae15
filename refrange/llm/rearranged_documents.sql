WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
           [('0x' || sha256('1:' || doc_id)[place:place + 7])::BIGINT FOR place IN [1, 9, 17, 25]] AS draws
    FROM documents
), cut AS (
    SELECT *, least(draws[1] % (n + 1), draws[2] % (n + 1)) AS early,
           greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS late,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
                WHEN draws[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
           '<P>' || substr(whole, 1, early) AS prefix, '<S>' || substr(whole, late + 1) AS suffix,
           '<M>' || substr(whole, early + 1, late - early) AS middle
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, early) AS prefix_chars,
       if(form = 'plain', NULL, late - early) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN prefix || suffix || middle WHEN 'spm' THEN suffix || prefix || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
