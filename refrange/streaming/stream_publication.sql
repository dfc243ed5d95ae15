SELECT id AS night_id, taxa_taxon_list_id, date_start, passes, sref, sref_system, public_name AS location_name,
       blur AS sensitivity_precision
FROM (SELECT *, {{_public_place}} FROM new_nights)
WHERE sensitivity < 3 AND sref IS NOT NULL AND id NOT IN (SELECT id FROM nights WHERE occurrence_id IS NOT NULL)
