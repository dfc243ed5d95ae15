WITH RECURSIVE positions AS (
    SELECT easting, northing, min(id) AS id, count(*) AS nights
    FROM nights WHERE NOT autogenerated AND easting IS NOT NULL AND northing IS NOT NULL GROUP BY ALL
), links AS (
    SELECT a.id, b.id AS other
    FROM positions a JOIN positions b ON sqrt((a.easting - b.easting) ^ 2 + (a.northing - b.northing) ^ 2) <= 250
), reached AS (
    SELECT id, other FROM links
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
)
SELECT easting, northing, min(other) AS site_id, count(*) AS site_positions, nights
FROM positions JOIN reached USING (id)
GROUP BY ALL
