WITH vocabulary AS (SELECT map_from_entries(list((id, term))) AS term FROM terms)
SELECT n.id, taxa.default_common_name AS common_name, taxa.preferred_taxon AS latin_name, location_name,
       entered_sref AS sref, ['open', '10km blur', 'private'][sensitivity] AS sensitivity, date_start, passes,
       term[pass_definition_id] AS pass_definition, term[detector_make_id] AS detector_make, detector_model,
       detector_height_m, roost_within_25m, activity_elevated_by_roost, roost_species,
       term[linear_feature_adjacent_id] AS linear_feature_adjacent, term[linear_feature_25m_id] AS linear_feature_25m,
       term[anthropogenic_feature_adjacent_id] AS anthropogenic_feature_adjacent,
       term[anthropogenic_feature_25m_id] AS anthropogenic_feature_25m, temperature_c, term[rainfall_id] AS rainfall,
       wind_speed_mph, notes, occurrence_id, created_on, surname || ', ' || first_name AS creator, import_guid
FROM vocabulary, nights n
JOIN taxa ON taxa.id = n.taxa_taxon_list_id
JOIN uploaders ON uploaders.id = n.created_by_id
WHERE pass_definition_id IN (SELECT id FROM terms)
