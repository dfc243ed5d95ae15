SELECT min(id) AS first_pass_id, import_guid, taxa_taxon_list_id, external_key, night AS date_start,
       dayofyear(night)::INT AS day_of_year, detector_identity AS location_name, {{_degrees_text}} AS entered_sref,
       '4326' AS entered_sref_system, sensitivity, pass_definition_id, wind_speed_mph,
       sum(number_of_bats)::BIGINT AS passes
FROM ({{_nightly_passes}})
WHERE taken
GROUP BY night, {{SERIES}}
