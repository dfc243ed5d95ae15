SELECT r.id AS request_id, n.import_guid, surname || coalesce(', ' || first_name, '') AS imported_by,
       min(n.created_on) AS date_time, count(*) AS records
FROM analysis_requests r
JOIN nights n ON (r.uploader_id IS NULL OR n.created_by_id = r.uploader_id)
             AND (r.map_sq_10km_id IS NULL OR n.map_sq_10km_id = r.map_sq_10km_id)
JOIN uploaders ON uploaders.id = n.created_by_id
WHERE r.kind = 'listing' AND NOT n.autogenerated AND n.import_guid IS NOT NULL AND n.external_key IS NOT NULL
GROUP BY ALL
