WITH members AS (
    SELECT r.id AS request_id, n.*
    FROM analysis_requests r JOIN ({{_referenced_nights}}) n USING (grid_ref, date_start)
    WHERE r.kind = 'sample' AND coalesce(n.location_name, '') = coalesce(r.location_name, '')
), targets AS (
    SELECT r.*, list(n.id) AS member_ids, {{_envelope}}
    FROM analysis_requests r JOIN members n ON n.request_id = r.id GROUP BY ALL
), cohort AS (
    SELECT t.id AS request_id, list_contains(t.member_ids, n.id) AS is_target, n.*
    FROM targets t JOIN nights n ON {{_around_envelope}}
    WHERE t.analysable AND coalesce(n.detector_make_id = t.filter_detector_make_id, true)
), merged AS (
    SELECT request_id, is_target, {{RECORD}}, min(id) AS night_id, max(passes_summed) AS passes FROM cohort GROUP BY ALL
), ranked AS (
    SELECT *, percent_rank() OVER (PARTITION BY request_id ORDER BY passes NULLS LAST) AS fraction FROM merged
), lines AS (
    SELECT request_id, location_name, entered_sref, entered_sref_system, easting, northing, date_start, {{SETUP}},
           taxa.external_key AS species_key, taxa.preferred_taxon AS species,
           min(night_id) AS night_id, max(passes) AS passes, max(fraction) AS fraction
    FROM ranked JOIN taxa ON taxa.id = ranked.taxa_taxon_list_id
    WHERE is_target AND NOT autogenerated GROUP BY ALL
)
SELECT request_id, night_id, location_name, entered_sref, date_start, species_key, species, passes, {{_report_scores}},
       (SELECT count(DISTINCT ({{RECORD}})) FROM (SELECT {{_null_text_as_empty}} FROM cohort) c
        WHERE c.request_id = lines.request_id AND c.external_key = lines.species_key
          AND c.easting + c.northing IS NOT NULL) AS reference_range_size
FROM lines
