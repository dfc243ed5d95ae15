WITH as_text AS (
    SELECT id, first_night_id, COLUMNS(* EXCLUDE (id, first_night_id, roost_species))::VARCHAR
    FROM (SELECT id, first_night_id, passes, {{SETUP}} FROM ({{_due_nights}}))
), cells AS (
    SELECT *, if(attribute IN ('passes', 'pass_definition_id'), 'occurrence', 'sample') AS owner_type,
           CASE WHEN ends_with(attribute, '_id') THEN cell::BIGINT END AS term_id
    FROM (UNPIVOT as_text ON COLUMNS(* EXCLUDE (id, first_night_id)) INTO NAME attribute VALUE cell)
)
SELECT owner_type, cells.id AS night_id, attribute, term_id, if(term_id IS NULL, cell, terms.term) AS value
FROM cells LEFT JOIN terms ON terms.id = cells.term_id
WHERE owner_type = 'occurrence' OR cells.id = first_night_id
