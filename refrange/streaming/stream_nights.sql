SELECT min(id) AS first_pass_id, import_guid, taxa_taxon_list_id, external_key, night,
       detector_identity AS location_name, count(*) AS pass_rows, sum(number_of_bats)::BIGINT AS passes
FROM ({{_nightly_passes}})
WHERE processed IS FALSE AND in_range
GROUP BY night, {{SERIES}}
