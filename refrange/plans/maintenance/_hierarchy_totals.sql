-- The rows of a relation named summable, each with the total of its own and its lower taxa.
WITH placed AS (
    SELECT *, {{_context}} AS context FROM summable
), children AS (
    SELECT parent_id, id, external_key FROM taxa WHERE preferred
), descendants AS (
    SELECT parent_id AS taxon_id, external_key FROM children
    UNION
    SELECT child.parent_id, grandchild.external_key FROM children child JOIN children grandchild
        ON grandchild.parent_id = child.id
)
SELECT n.*,
       CASE WHEN n.taxa_taxon_list_id IN (SELECT taxon_id FROM ({{taxon_ancestors}})) THEN n.passes + (
           SELECT coalesce(sum(o.passes), 0) FROM placed o JOIN descendants d USING (external_key)
           WHERE o.context = n.context AND d.taxon_id = n.taxa_taxon_list_id)
       END::BIGINT AS total
FROM placed n
