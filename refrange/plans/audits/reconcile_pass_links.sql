SELECT p.night_id, if(n.id IS NULL, 'missing_night', 'count_differs') AS problem, n.import_guid,
       count(*) AS pass_rows, sum(p.number_of_bats)::BIGINT AS bats, n.passes AS stored_passes
FROM passes p LEFT JOIN nights n ON n.id = p.night_id
WHERE p.night_id IS NOT NULL
GROUP BY ALL
HAVING bats IS DISTINCT FROM stored_passes
