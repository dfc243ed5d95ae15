-- Each candidate beside every night of its taxon.
SELECT t.id AS candidate_id, n.id AS night_id, n.passes_summed, n.passes_summed < t.passes AS is_lower,
       n.pass_definition_id = t.pass_definition_id AS definition_ok, {{_point_tests}},
       definition_ok AND season_ok AND radius_ok AND make_ok AND temperature_ok AND wind_ok AS in_cohort
FROM candidates t LEFT JOIN nights n ON n.external_key = t.external_key
