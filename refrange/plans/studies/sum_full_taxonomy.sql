WITH RECURSIVE climb AS (
    SELECT name.id AS name_id, [min(own.id)] AS path
    FROM taxa name JOIN taxa own USING (taxon_meaning_id, taxon_list_id)
    WHERE own.preferred GROUP BY name.id
    UNION ALL
    SELECT name_id, list_append(path, parent.id)
    FROM climb JOIN taxa child ON child.id = path[-1] JOIN taxa parent ON parent.id = child.parent_id
    WHERE parent.preferred AND NOT list_contains(path, parent.id)
)
SELECT path[-1] AS taxon_id, pass_definition_id, year(date_start)::INT AS year, count(*) AS records,
       sum(passes)::BIGINT AS passes, sum(if(len(path) = 1, passes, 0))::BIGINT AS own_passes,
       max(len(path) - 1)::INT AS levels_below
FROM nights JOIN climb ON climb.name_id = nights.taxa_taxon_list_id
WHERE NOT autogenerated
GROUP BY ALL
