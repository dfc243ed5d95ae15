WITH lines AS (
    SELECT 'nights' AS kind, * FROM ({{_night_lines}})
    UNION ALL BY NAME
    SELECT 'passes' AS kind, * FROM ({{_pass_lines}})
), cells AS (
    SELECT kind, import_guid, line_no, taxon_list_id, cell, lower(label) AS label
    FROM lines UNPIVOT (label FOR cell IN (species, pass_definition, detector_make, linear_feature_adjacent,
        linear_feature_25m, anthropogenic_feature_adjacent, anthropogenic_feature_25m, rainfall))
), entries AS (
    SELECT 'species' AS vocabulary, taxon_list_id, lower(trim(taxon, E' \t\r\n')) AS label, id FROM taxa
    UNION ALL
    SELECT termlist, NULL, lower(trim(term, E' \t\r\n')), id FROM terms
), matched AS (
    SELECT c.*, (SELECT CASE WHEN count(*) = 1 THEN min(e.id) END FROM entries e
                 WHERE e.label = c.label AND starts_with(c.cell, e.vocabulary)
                   AND coalesce(e.taxon_list_id = c.taxon_list_id, true)) AS id
    FROM cells c
), found AS (
    SELECT kind, import_guid, line_no, map_from_entries(list((cell, id))) AS ids,
           list(cell ORDER BY cell) FILTER (id IS NULL) AS unresolved
    FROM matched GROUP BY ALL
)
SELECT kind, import_guid, line_no, ids['species'] AS taxa_taxon_list_id, taxa.external_key,
       CASE WHEN pass_definition IS NULL THEN file_definition_id ELSE ids['pass_definition'] END AS pass_definition_id,
       ids['detector_make'] AS detector_make_id,
       ids['linear_feature_adjacent'] AS linear_feature_adjacent_id,
       ids['linear_feature_25m'] AS linear_feature_25m_id,
       ids['anthropogenic_feature_adjacent'] AS anthropogenic_feature_adjacent_id,
       ids['anthropogenic_feature_25m'] AS anthropogenic_feature_25m_id,
       ids['rainfall'] AS rainfall_id,
       coalesce(unresolved, []) AS unresolved
FROM lines
LEFT JOIN found USING (kind, import_guid, line_no)
LEFT JOIN taxa ON taxa.id = ids['species']
