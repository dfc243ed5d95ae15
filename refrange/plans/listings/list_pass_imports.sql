SELECT import_guid, surname || coalesce(', ' || first_name, '') AS imported_by, min(created_on) AS date_time,
       string_agg(DISTINCT place, '; ' ORDER BY place) AS map_references, count(*) AS records
FROM (SELECT *, {{_degrees_text}} AS place FROM passes) p JOIN uploaders ON uploaders.id = p.created_by_id
WHERE import_guid IS NOT NULL AND external_key IS NOT NULL
GROUP BY ALL
