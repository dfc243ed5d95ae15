WITH summable AS (SELECT * FROM nights)
SELECT id, import_guid, autogenerated, passes_summed AS stored, total AS expected
FROM ({{_hierarchy_totals}})
WHERE passes_summed IS DISTINCT FROM total
