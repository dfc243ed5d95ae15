-- The parent rows lacked by the is_new rows of a relation named filled.
WITH placed AS (SELECT *, {{_context}} AS context FROM filled)
SELECT min(id) AS source_id, a.ancestor_id AS taxa_taxon_list_id, a.ancestor_key AS external_key, entered_sref,
       entered_sref_system, easting, northing, geom, sensitivity, date_start, day_of_year, {{SETUP}}, notes,
       import_guid, 0::BIGINT AS passes, true AS autogenerated
FROM placed n
JOIN ({{taxon_ancestors}}) a ON a.taxon_id = n.taxa_taxon_list_id AND a.depth > 0
WHERE is_new AND NOT EXISTS (SELECT 1 FROM placed o WHERE o.context = n.context AND o.external_key = a.ancestor_key)
GROUP BY ALL
