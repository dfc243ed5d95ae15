SELECT 'terms' AS source, id, termlist, NULL::BIGINT AS taxon_list_id, NULL::VARCHAR AS external_key, term AS label,
       row_number() OVER (PARTITION BY termlist ORDER BY sort_order NULLS LAST, id)::INT AS position
FROM terms WHERE preferred
UNION ALL
SELECT 'taxa', id, NULL, taxon_list_id, external_key, taxon,
       row_number() OVER (PARTITION BY taxon_list_id ORDER BY taxon, id)::INT
FROM taxa WHERE preferred
