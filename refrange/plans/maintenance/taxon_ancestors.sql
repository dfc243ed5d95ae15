WITH RECURSIVE climb AS (
    SELECT name.id AS taxon_id, 0 AS depth, own.id, own.external_key, own.parent_id
    FROM taxa name JOIN taxa own USING (taxon_meaning_id, taxon_list_id)
    WHERE own.preferred
    UNION
    SELECT climb.taxon_id, climb.depth + 1, parent.id, parent.external_key, parent.parent_id
    FROM climb JOIN taxa parent ON parent.id = climb.parent_id
    WHERE parent.preferred AND climb.depth < 2
)
SELECT taxon_id, depth, id AS ancestor_id, external_key AS ancestor_key FROM climb
