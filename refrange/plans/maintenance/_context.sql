-- An expression: a night's detector and date, or null if it has no position or no import.
CASE WHEN easting IS NOT NULL AND northing IS NOT NULL AND import_guid IS NOT NULL THEN (
    import_guid, easting, northing, date_start, coalesce(notes, ''), pass_definition_id, detector_make_id,
    detector_model, coalesce(detector_height_m, 0), roost_within_25m, activity_elevated_by_roost,
    coalesce(roost_species, ''), coalesce(temperature_c, -100),
    [coalesce(code, -1) FOR code IN [linear_feature_adjacent_id, linear_feature_25m_id,
        anthropogenic_feature_adjacent_id, anthropogenic_feature_25m_id, rainfall_id, wind_speed_mph]]
) END
