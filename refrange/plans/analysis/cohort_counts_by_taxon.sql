SELECT t.id AS request_id, taxa.external_key, count(*) AS filtercount
FROM ({{_import_targets}}) t
JOIN nights n ON {{_around_envelope}}
JOIN taxa ON taxa.id = n.taxa_taxon_list_id
WHERE t.kind = 'import' AND list_contains(t.taxon_keys, n.external_key)
GROUP BY ALL
