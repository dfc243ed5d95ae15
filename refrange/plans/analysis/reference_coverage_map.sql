WITH in_reach AS (
    SELECT s.id AS square_id, n.pass_definition_id, n.external_key, count(*) AS taxon_nights
    FROM map_squares s JOIN nights n ON sqrt((n.easting - s.x) ^ 2 + (n.northing - s.y) ^ 2) < 100000
    WHERE s.size = 10000 AND n.external_key IS NOT NULL
    GROUP BY ALL
)
SELECT square_id, pass_definition_id, sum(taxon_nights)::BIGINT AS nights, count(*) AS taxa,
       count(*) FILTER (taxon_nights >= 1000) AS well_covered_taxa
FROM in_reach
GROUP BY ALL
