SELECT candidate_id, count(*) FILTER (in_cohort) AS filtercount,
       round_even(count(*) FILTER (in_cohort AND is_lower) / nullif(filtercount, 0) * 100, 0)::INT AS percentile,
       ['low', 'low/moderate', 'moderate', 'moderate/high', 'high', 'high'][percentile // 20 + 1] AS activity_level
FROM ({{_candidate_nights}})
GROUP BY candidate_id
