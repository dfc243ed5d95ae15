WITH RECURSIVE holdings AS (
    SELECT DISTINCT import_guid, dense_rank() OVER (ORDER BY {{RECORD}}) AS record
    FROM nights WHERE NOT autogenerated AND import_guid IS NOT NULL
), links AS (
    SELECT a.import_guid, b.import_guid AS other, record FROM holdings a JOIN holdings b USING (record)
), reached AS (
    SELECT import_guid, other FROM links
    UNION
    SELECT reached.import_guid, links.other FROM reached JOIN links ON links.import_guid = reached.other
)
SELECT import_guid, family, family_size, records, shared_records
FROM (SELECT import_guid, min(other) AS family, count(*) AS family_size FROM reached GROUP BY ALL)
JOIN (SELECT import_guid, count(DISTINCT record) AS records,
             count(DISTINCT record) FILTER (other <> import_guid) AS shared_records
      FROM links GROUP BY ALL) USING (import_guid)
