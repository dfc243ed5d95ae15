WITH gaps AS (
    SELECT import_guid, created_on,
           created_on > lag(created_on) OVER (PARTITION BY import_guid ORDER BY created_on) + INTERVAL 5 MINUTE AS gap
    FROM passes
), numbered AS (
    SELECT *, count(*) FILTER (gap) OVER (PARTITION BY import_guid ORDER BY created_on) AS gaps_so_far FROM gaps
)
SELECT import_guid, min(created_on) AS started_on, max(created_on) AS ended_on,
       max(created_on) + INTERVAL 5 MINUTE AS settled_on, count(*) AS pass_rows
FROM numbered
GROUP BY import_guid, gaps_so_far
