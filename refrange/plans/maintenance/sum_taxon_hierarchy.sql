WITH summable AS (
    SELECT n.* REPLACE (coalesce(n.external_key, t.external_key) AS external_key)
    FROM ({{_rows_in_force}}) n LEFT JOIN taxa t ON t.id = n.taxa_taxon_list_id
)
SELECT id, taxa_taxon_list_id, passes, total AS passes_summed FROM ({{_hierarchy_totals}}) WHERE is_new
