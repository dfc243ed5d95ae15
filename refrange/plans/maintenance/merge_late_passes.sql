WITH concerned AS (
    SELECT * FROM ({{_nightly_passes}})
    WHERE settled
    QUALIFY count(DISTINCT processed) OVER (PARTITION BY import_guid) = 2
), late AS (
    SELECT min(id) AS first_pass_id, import_guid, night, taxa_taxon_list_id,
           min(night_id) FILTER (processed AND night_id IN (SELECT id FROM nights)) AS night_id,
           sum(number_of_bats) FILTER (NOT processed)::BIGINT AS added, sum(number_of_bats)::BIGINT AS passes,
           list(id) FILTER (NOT processed OR night_id IS NULL OR night_id NOT IN (SELECT id FROM nights)) AS moving
    FROM concerned
    WHERE processed IS NOT NULL AND in_range
    GROUP BY night, {{SERIES}}
    HAVING NOT bool_and(processed)
), moves AS (
    SELECT unnest(moving) AS id, coalesce('stored ' || night_id, 'new ' || first_pass_id) AS target FROM late
), counts AS (
    SELECT coalesce(target, 'stored ' || night_id) AS named, sum(number_of_bats)::BIGINT AS stored_passes
    FROM passes LEFT JOIN moves USING (id) GROUP BY ALL
)
SELECT first_pass_id, late.import_guid, night, late.taxa_taxon_list_id, night_id,
       CASE WHEN night_id IS NULL THEN 'insert' ELSE 'update' END AS action, added, late.passes, occurrence_id,
       stored_passes
FROM late LEFT JOIN nights ON nights.id = late.night_id
JOIN counts ON named = coalesce('stored ' || night_id, 'new ' || first_pass_id)
