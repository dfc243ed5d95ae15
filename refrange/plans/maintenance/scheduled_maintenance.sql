WITH nightly AS (
    {{_nightly_passes}}
), touched AS (
    SELECT import_guid FROM new_nights UNION SELECT import_guid FROM nightly WHERE taken
    UNION SELECT import_guid FROM nights SEMI JOIN new_nights USING (id)
), store AS (
    SELECT n.*, EXISTS (SELECT 1 FROM touched t WHERE t.import_guid IS NOT DISTINCT FROM n.import_guid) AS is_touched
    FROM ({{_rows_in_force}}) n
), unfilled AS (
    SELECT * FROM store
    WHERE is_touched AND NOT autogenerated AND NOT EXISTS (SELECT 1 FROM passes WHERE passes.night_id = store.id)
    UNION ALL BY NAME
    SELECT -min(id) AS id, taxa_taxon_list_id, external_key, {{_degrees_text}} AS entered_sref,
           '4326' AS entered_sref_system,
           CASE WHEN abs(lat) < 90 THEN {x: 6378137 * radians(lon), y: 6378137 * asinh(tan(radians(lat)))} END AS geom,
           greatest(sensitivity, max(named)) AS sensitivity, night AS date_start, dayofyear(night) AS day_of_year,
           sum(number_of_bats) AS passes, {{SETUP}}, import_guid, false AS autogenerated
    FROM nightly SEMI JOIN touched ON touched.import_guid IS NOT DISTINCT FROM nightly.import_guid
    LEFT JOIN (SELECT id AS night_id, sensitivity AS named FROM store) USING (night_id)
    WHERE taken OR (processed AND in_range)
    GROUP BY night, {{SERIES}}
), judged AS (
    SELECT n.*, t.external_key AS taxon_key,
           t.id IS NOT NULL AND (easting IS NULL OR northing IS NULL) AS unplaced,
           unplaced OR (t.id IS NOT NULL AND n.external_key IS NULL) AS refilled
    FROM unfilled n LEFT JOIN taxa t ON t.id = n.taxa_taxon_list_id
), known AS (
    SELECT (import_guid, entered_sref, entered_sref_system) AS place, arg_min(easting, id) AS easting,
           arg_min(northing, id) AS northing
    FROM unfilled WHERE easting IS NOT NULL AND northing IS NOT NULL GROUP BY ALL
), filled AS (
    SELECT n.* REPLACE (if(refilled, taxon_key, external_key) AS external_key, true AS is_new,
                        if(unplaced, coalesce(k.easting, g.easting), n.easting) AS easting,
                        if(unplaced, coalesce(k.northing, g.northing), n.northing) AS northing)
    FROM judged n LEFT JOIN ({{_grid_positions}}) g ON g.geom = n.geom
    LEFT JOIN known k ON k.place = (import_guid, entered_sref, entered_sref_system) AND g.easting IS NOT NULL
), summable AS (
    SELECT * FROM filled UNION ALL BY NAME SELECT * FROM ({{_missing_parents}})
), refreshed AS (
    SELECT * REPLACE (total AS passes_summed) FROM ({{_hierarchy_totals}})
    UNION ALL BY NAME
    SELECT * FROM store WHERE NOT is_touched
)
SELECT import_guid, date_start, taxa_taxon_list_id, autogenerated, count(*) AS records,
       sum(passes)::BIGINT AS passes, sum(passes_summed)::BIGINT AS passes_summed
FROM refreshed
GROUP BY ALL
