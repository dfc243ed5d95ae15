WITH own AS (
    SELECT name.id AS name_id, min(preferred_name.id) AS id
    FROM taxa name JOIN taxa preferred_name USING (taxon_meaning_id, taxon_list_id)
    WHERE preferred_name.preferred GROUP BY ALL
), towards AS (
    SELECT name_id, own.id AS own_id, unnest(list_distinct([own.id, parent.id, grandparent.id])) AS taxon_id
    FROM own JOIN taxa USING (id)
    LEFT JOIN taxa parent ON parent.id = taxa.parent_id AND parent.preferred
    LEFT JOIN taxa grandparent ON grandparent.id = parent.parent_id AND grandparent.preferred
)
SELECT min(id) AS first_night_id, taxon_id, import_guid, date_start,
       sum(if(taxon_id = own_id, passes, 0))::BIGINT AS own_passes, sum(passes)::BIGINT AS passes_summed,
       bool_and(taxon_id <> own_id) AS autogenerated
FROM (SELECT *, {{_context}} AS context FROM new_nights) n JOIN towards ON towards.name_id = n.taxa_taxon_list_id
WHERE context IS NOT NULL
GROUP BY context, taxon_id, import_guid, date_start
