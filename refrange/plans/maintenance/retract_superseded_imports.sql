WITH supplied AS (
    SELECT * FROM nights WHERE NOT autogenerated AND import_guid IS NOT NULL
), records AS (
    SELECT DISTINCT import_guid, dense_rank() OVER (ORDER BY {{RECORD}}) AS record FROM supplied
), changing AS (
    SELECT import_guid FROM new_nights
    UNION SELECT import_guid FROM nights SEMI JOIN new_nights USING (id)
    UNION SELECT import_guid FROM passes WHERE processed IS NOT TRUE
), imports AS (
    SELECT import_guid, row_number() OVER (ORDER BY min(created_on), import_guid) AS turn,
           EXISTS (FROM changing c WHERE c.import_guid = s.import_guid) AS busy,
           (SELECT count(*) FROM records r WHERE r.import_guid = s.import_guid) AS size
    FROM supplied s GROUP BY import_guid
), repeats AS (
    SELECT a.import_guid, b.import_guid AS later, b.turn
    FROM imports a JOIN records x ON x.import_guid = a.import_guid
    JOIN records y ON y.record = x.record JOIN imports b ON b.import_guid = y.import_guid
    WHERE b.turn > a.turn AND NOT a.busy AND NOT b.busy
    GROUP BY a.import_guid, a.size, b.import_guid, b.turn HAVING count(*) = a.size
), judged AS (
    SELECT import_guid, busy,
           (SELECT arg_max(later, turn) FROM repeats r WHERE r.import_guid = i.import_guid) AS superseded_by,
           (SELECT count(*) FROM nights n WHERE n.import_guid = i.import_guid) AS night_rows,
           (SELECT count(*) FROM passes p WHERE p.import_guid = i.import_guid) AS pass_rows,
           (SELECT count(DISTINCT o.id) FROM nights n JOIN public_occurrences o ON o.id = n.occurrence_id
            WHERE n.import_guid = i.import_guid) AS occurrences
    FROM imports i
)
SELECT import_guid, busy, superseded_by, if(superseded_by IS NULL, 0, night_rows) AS nights_removed,
       if(superseded_by IS NULL, 0, pass_rows) AS passes_removed,
       if(superseded_by IS NULL, 0, occurrences) AS occurrences_removed,
       night_rows - nights_removed AS nights_left, pass_rows - passes_removed AS passes_left
FROM judged
