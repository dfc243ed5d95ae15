WITH compared AS (
    SELECT t.id AS request_id, t.night_id, n.*, {{_point_tests}}
    FROM analysis_requests t, nights n WHERE t.kind = 'night'
), ranked AS (
    SELECT *, percent_rank() OVER (PARTITION BY request_id ORDER BY passes_summed NULLS LAST) AS fraction
    FROM compared WHERE season_ok AND radius_ok AND temperature_ok AND wind_ok
)
SELECT request_id, night_id, date_start AS night, taxa.preferred_taxon AS species, passes_summed,
       round_even(fraction * 100, 0)::INT AS percentile, autogenerated
FROM ranked JOIN taxa ON taxa.id = ranked.taxa_taxon_list_id
WHERE ranked.id = night_id
