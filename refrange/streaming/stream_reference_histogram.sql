SELECT taxa_taxon_list_id, pass_definition_id, passes, count(*) AS nights, min(place) - 1 AS nights_below
FROM (SELECT *, rank() OVER (PARTITION BY taxa_taxon_list_id, pass_definition_id ORDER BY passes) AS place
      FROM ({{_rows_in_force}}) WHERE NOT autogenerated)
GROUP BY ALL
