WITH stages AS (
    SELECT candidate_id, is_lower, unnest([1, 2, 3, 4]) AS stage,
           definition_ok AND unnest([in_season AND km < 100, in_season AND km < 200, in_season, true]) AS kept
    FROM ({{_candidate_nights}})
), counted AS (
    SELECT candidate_id, stage, count(*) FILTER (kept) AS filtercount, count(*) FILTER (kept AND is_lower) AS below
    FROM stages GROUP BY ALL
)
SELECT candidate_id, stage, filtercount, round_even(below / nullif(filtercount, 0) * 100, 0)::INT AS percentile
FROM counted
WHERE filtercount >= 1000 OR stage = 4
QUALIFY stage = min(stage) OVER (PARTITION BY candidate_id)
