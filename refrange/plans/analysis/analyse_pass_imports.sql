WITH cohort AS (
    SELECT t.id AS request_id, n.import_guid = t.import_guid AS is_target, n.id AS night_id,
           n.external_key AS night_key, n.passes_summed,
           percent_rank() OVER (PARTITION BY t.id ORDER BY n.passes_summed NULLS LAST) AS fraction
    FROM ({{_import_targets}}) t JOIN nights n ON {{_around_envelope}}
    WHERE t.kind = 'pass_import' AND coalesce(n.detector_make_id = t.filter_detector_make_id, true)
), lines AS (
    SELECT request_id, detector_identity, lat, lon, date_start, pass_time, {{SETUP}}, {{META}},
           taxa.external_key AS species_key, taxa.preferred_taxon AS species,
           min(passes.id) AS pass_id, max(passes_summed) AS passes, max(fraction) AS fraction
    FROM cohort JOIN passes USING (night_id) JOIN taxa ON taxa.id = passes.taxa_taxon_list_id
    WHERE is_target GROUP BY ALL
), sizes AS (
    SELECT request_id, night_key AS species_key, count(*) AS reference_range_size FROM cohort GROUP BY ALL
)
SELECT request_id, pass_id, detector_identity, date_start, pass_time, species_key, species, passes,
       {{_report_scores}}, reference_range_size
FROM lines JOIN sizes USING (request_id, species_key)
