WITH ranked AS (
    SELECT id, percent_rank() OVER (PARTITION BY pass_definition_id ORDER BY passes_summed NULLS LAST) AS fraction,
           CASE WHEN external_key IS NOT NULL THEN percent_rank() OVER (
               PARTITION BY pass_definition_id, external_key ORDER BY passes_summed NULLS LAST) END AS in_species
    FROM nights
)
SELECT id, fraction, {{_report_scores}}, round_even(in_species * 100, 0)::INT AS species_percentile,
       ['low', 'low/moderate', 'moderate', 'moderate/high', 'high', 'high'][species_percentile // 20 + 1]
           AS species_level
FROM ranked
