WITH flagged AS (
    SELECT occurrence_id AS id, min(id) AS night_id FROM nights WHERE autogenerated OR sensitivity = 3 GROUP BY ALL
), marked AS (
    SELECT * FROM public_occurrences LEFT JOIN flagged USING (id)
), owners AS (
    SELECT 'occurrence' AS owner_type, id, night_id FROM marked WHERE night_id IS NOT NULL
    UNION ALL
    SELECT 'sample', sample_id, min(night_id) FROM marked WHERE sample_id IN (SELECT id FROM public_samples)
    GROUP BY sample_id HAVING count(night_id) = count(*)
)
SELECT 'public_' || owner_type || 's' AS source_table, id, night_id FROM owners
UNION ALL
SELECT 'public_values', v.id, night_id
FROM public_values v JOIN public_attributes a ON a.id = v.attribute_id
JOIN owners o ON o.owner_type = a.owner_type AND o.id = v.owner_id
