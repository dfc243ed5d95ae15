SELECT min(id) AS night_id, taxa_taxon_list_id, date_start, max(passes_summed) AS passes_summed, count(*) AS copies,
       count(DISTINCT ({{META}}, import_guid)) AS import_rows
FROM nights
GROUP BY {{RECORD}}
