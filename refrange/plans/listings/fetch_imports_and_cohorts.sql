WITH merged AS (
    SELECT n.* REPLACE (coalesce(n.external_key, t.external_key) AS external_key)
    FROM new_nights n LEFT JOIN taxa t ON t.id = n.taxa_taxon_list_id
    UNION ALL BY NAME
    SELECT * FROM nights ANTI JOIN new_nights USING (id)
), asked AS (
    SELECT * FROM analysis_requests WHERE kind IN ('import', 'pass_import')
), tested AS (
    SELECT t.id AS request_id, n.id, n.passes, n.updated_on, {{_point_tests}}
    FROM candidates t JOIN merged n USING (external_key, pass_definition_id)
), fetched AS (
    SELECT kind, r.id AS request_id, 'nights' AS source_table, n.id, n.passes, n.updated_on
    FROM asked r LEFT JOIN merged n USING (import_guid)
    UNION ALL
    SELECT kind, r.id, 'passes', p.id, p.number_of_bats, p.updated_on
    FROM asked r LEFT JOIN passes p USING (import_guid)
    UNION ALL
    SELECT 'candidate', c.id, 'nights', n.id, n.passes, n.updated_on
    FROM candidates c
    LEFT JOIN (FROM tested WHERE season_ok AND radius_ok AND make_ok AND temperature_ok AND wind_ok) n
        ON n.request_id = c.id
)
SELECT kind, request_id, source_table, count(id) AS records, min(id) AS first_id, max(id) AS last_id,
       sum(passes)::BIGINT AS passes, max(updated_on) AS last_updated_on
FROM fetched
GROUP BY ALL
