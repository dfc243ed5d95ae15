SELECT import_guid, max(created_on) AS last_created_on, bool_and(settled) AS settled,
       count(*) FILTER (processed IS FALSE) AS waiting,
       count(*) FILTER (processed IS FALSE AND NOT in_range) AS out_of_range,
       count(*) FILTER (taken) AS ready
FROM ({{_nightly_passes}})
GROUP BY import_guid
HAVING waiting > 0
