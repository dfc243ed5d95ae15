WITH filled AS (
    SELECT n.* REPLACE (if(t.id IS NULL, n.external_key, t.external_key) AS external_key), n.id AS source_id,
           n.external_key AS old_key, n.passes_summed AS old_total, true AS is_new
    FROM nights n LEFT JOIN taxa t ON t.id = n.taxa_taxon_list_id
    WHERE NOT autogenerated
), summable AS (
    SELECT * FROM filled UNION ALL BY NAME SELECT * FROM ({{_missing_parents}})
)
SELECT 'nights' AS source_table, source_id, taxa_taxon_list_id, autogenerated, import_guid, old_key, external_key,
       passes, old_total, total AS passes_summed
FROM ({{_hierarchy_totals}})
UNION ALL
SELECT 'passes', p.id, taxa_taxon_list_id, false, import_guid, p.external_key,
       if(t.id IS NULL, p.external_key, t.external_key), number_of_bats, NULL, NULL
FROM passes p LEFT JOIN taxa t ON t.id = p.taxa_taxon_list_id
