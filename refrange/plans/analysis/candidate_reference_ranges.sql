SELECT candidate_id, passes_summed, count(*) AS nights, min(night_id) AS first_night_id, min(place) - 1 AS nights_below
FROM (SELECT *, rank() OVER (PARTITION BY candidate_id ORDER BY passes_summed NULLS LAST) AS place
      FROM ({{_candidate_nights}}) WHERE in_cohort)
GROUP BY ALL
