SELECT import_guid, line_no, r.taxa_taxon_list_id, r.external_key, l.entered_sref, l.entered_sref_system,
       v.sensitivity, v.date_start, v.day_of_year, v.passes, r.pass_definition_id, r.detector_make_id,
       l.detector_model, try_cast(l.detector_height_m AS DECIMAL(4, 2)) AS detector_height_m,
       coalesce(lower(l.roost_within_25m) IN ('yes', 'y', 'true', 't', '1'), false) AS roost_within_25m,
       coalesce(lower(l.activity_elevated_by_roost) IN ('yes', 'y', 'true', 't', '1'), false)
           AS activity_elevated_by_roost,
       try_cast(l.temperature_c AS DECIMAL(4, 2)) AS temperature_c, r.rainfall_id,
       try_cast(l.wind_speed_mph AS INT) AS wind_speed_mph, l.notes
FROM ({{_placed_lines}}) l
JOIN ({{validate_night_uploads}}) v USING (import_guid, line_no)
JOIN ({{resolve_upload_lookups}}) r USING (import_guid, line_no)
WHERE l.readable AND r.kind = 'nights' AND v.errors = [] AND r.unresolved = []
