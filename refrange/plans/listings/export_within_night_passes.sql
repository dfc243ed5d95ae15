SELECT passes.id, import_guid, taxa.preferred_taxon AS species, number_of_bats, detector_identity, date_start,
       pass_time, lat, lon
FROM passes JOIN taxa ON taxa.id = passes.taxa_taxon_list_id
WHERE import_guid IS NOT NULL
