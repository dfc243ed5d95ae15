WITH filled AS (
    SELECT n.* REPLACE (coalesce(n.external_key, t.external_key) AS external_key)
    FROM ({{_rows_in_force}}) n LEFT JOIN taxa t ON t.id = n.taxa_taxon_list_id
)
SELECT source_id, taxa_taxon_list_id, external_key, import_guid, date_start, easting, northing, sensitivity,
       detector_height_m, passes, autogenerated
FROM ({{_missing_parents}})
