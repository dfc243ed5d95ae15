SELECT candidate_id, count(night_id) AS same_taxon,
       count(*) FILTER (definition_ok) AS after_definition,
       count(*) FILTER (definition_ok AND season_ok) AS after_season,
       count(*) FILTER (definition_ok AND season_ok AND radius_ok) AS after_radius,
       count(*) FILTER (definition_ok AND season_ok AND radius_ok AND make_ok) AS after_make,
       count(*) FILTER (definition_ok AND season_ok AND radius_ok AND make_ok AND temperature_ok) AS after_temperature,
       count(*) FILTER (in_cohort) AS after_wind
FROM ({{_candidate_nights}})
GROUP BY candidate_id
