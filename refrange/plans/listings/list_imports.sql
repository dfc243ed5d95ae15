SELECT import_guid, surname || coalesce(', ' || first_name, '') AS imported_by, min(created_on) AS date_time,
       string_agg(DISTINCT location_name, '; ' ORDER BY location_name) AS location_names, count(*) AS records
FROM nights JOIN uploaders ON uploaders.id = nights.created_by_id
WHERE NOT autogenerated AND import_guid IS NOT NULL AND external_key IS NOT NULL
GROUP BY ALL
