WITH found AS (
    SELECT r.id, n.pass_definition_id FROM analysis_requests r JOIN nights n USING (import_guid) WHERE r.kind = 'import'
    UNION
    SELECT r.id, n.pass_definition_id
    FROM analysis_requests r JOIN ({{_referenced_nights}}) n USING (grid_ref, date_start)
    WHERE r.kind = 'sample' AND coalesce(n.location_name, '') = coalesce(r.location_name, '')
)
SELECT id AS request_id, kind,
       CASE count(pass_definition_id) WHEN 0 THEN 'no_target' WHEN 1 THEN 'analysable' ELSE 'mixed_definitions' END
           AS status,
       list(pass_definition_id ORDER BY pass_definition_id) FILTER (pass_definition_id IS NOT NULL)
           AS pass_definition_ids
FROM analysis_requests LEFT JOIN found USING (id)
WHERE kind IN ('import', 'sample')
GROUP BY id, kind
