SELECT grid_ref, date_start, location_name, strftime(date_start, '%Y-%m-%d') AS date_start_text,
       count(DISTINCT (entered_sref, entered_sref_system, external_key, {{SETUP}})) AS records
FROM (SELECT * REPLACE (coalesce(roost_species, '') AS roost_species) FROM ({{_referenced_nights}}))
WHERE NOT autogenerated AND external_key IS NOT NULL
GROUP BY ALL
