WITH stored AS (
    SELECT 'nights' AS source_table, * FROM nights
    UNION ALL BY NAME SELECT 'new_nights' AS source_table, * FROM new_nights
    UNION ALL BY NAME SELECT 'passes' AS source_table, * FROM passes
), cells AS (
    UNPIVOT stored ON taxa_taxon_list_id, pass_definition_id, detector_make_id, linear_feature_adjacent_id,
        linear_feature_25m_id, anthropogenic_feature_adjacent_id, anthropogenic_feature_25m_id, rainfall_id,
        created_by_id, updated_by_id, map_sq_10km_id, night_id, sensitivity
    INTO NAME column_name VALUE bad_value
)
SELECT source_table, id, column_name, bad_value FROM cells
WHERE NOT CASE
    WHEN column_name = 'taxa_taxon_list_id' THEN bad_value IN (SELECT id FROM taxa)
    WHEN column_name IN ('created_by_id', 'updated_by_id') THEN bad_value IN (SELECT id FROM uploaders)
    WHEN column_name = 'map_sq_10km_id' THEN bad_value IN (SELECT id FROM map_squares)
    WHEN column_name = 'night_id' THEN bad_value IN (SELECT id FROM nights)
    WHEN column_name = 'sensitivity' THEN bad_value IN (1, 2, 3)
    ELSE bad_value IN (SELECT id FROM terms) END
UNION
SELECT source_table, id, 'id', id FROM stored GROUP BY source_table, id HAVING count(*) > 1
