-- All passes with their night, their key filled, and whether a run on 1 November 2024 takes them.
SELECT p.* REPLACE (coalesce(p.external_key, t.external_key) AS external_key),
       (p.date_start + p.pass_time::TIME - INTERVAL 12 HOUR)::DATE AS night,
       abs(lat) <= 90 AND abs(lon) <= 180 AS in_range,
       max(created_on) OVER (PARTITION BY import_guid) <= TIMESTAMP '2024-10-31 23:55:00' AS settled,
       processed IS FALSE AND in_range AND settled AS taken
FROM passes p LEFT JOIN taxa t ON t.id = p.taxa_taxon_list_id
