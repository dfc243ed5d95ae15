-- Common table expressions: the cohorts of the requested imports, merged, and their sizes by taxon.
cohort AS (
    SELECT t.id AS request_id, n.import_guid = t.import_guid AS is_target, n.*
    FROM ({{_import_targets}}) t JOIN nights n ON {{_around_envelope}}
    WHERE t.kind = 'import' AND t.analysable AND coalesce(n.detector_make_id = t.filter_detector_make_id, true)
), merged AS (
    SELECT m.*, taxa.external_key AS species_key, taxa.preferred_taxon AS species
    FROM (SELECT request_id, is_target, {{RECORD}}, {{META}}, import_guid,
                 min(id) AS night_id, max(passes_summed) AS passes
          FROM cohort GROUP BY ALL) m
    LEFT JOIN taxa ON taxa.id = m.taxa_taxon_list_id
), sizes AS (
    SELECT request_id, external_key AS species_key,
           count(DISTINCT ({{RECORD}}, {{META}})) FILTER (easting + northing IS NOT NULL) AS reference_range_size
    FROM (SELECT {{_null_text_as_empty}} FROM cohort) GROUP BY ALL
)
