SELECT import_guid, line_no, r.taxa_taxon_list_id, v.lat, v.lon, v.sensitivity, v.date_start, v.pass_time,
       v.number_of_bats, l.detector_identity, r.pass_definition_id, r.detector_make_id,
       coalesce(lower(l.roost_within_25m) IN ('yes', 'y', 'true', 't', '1'), false) AS roost_within_25m,
       try_cast(l.temperature_c AS DECIMAL(4, 2)) AS temperature_c, l.site_name, l.created_on, l.created_by_id,
       false AS processed
FROM ({{_pass_lines}}) l
JOIN ({{validate_pass_uploads}}) v USING (import_guid, line_no)
JOIN ({{resolve_upload_lookups}}) r USING (import_guid, line_no)
WHERE r.kind = 'passes' AND v.errors = [] AND r.unresolved = []
