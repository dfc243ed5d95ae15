SELECT import_guid, count(a.processed) AS accepted, count(*) - count(a.processed) AS rejected,
       coalesce(sum(a.number_of_bats), 0)::BIGINT AS bats,
       min(line_no) FILTER (a.processed IS NULL) AS first_rejected_line
FROM (SELECT DISTINCT import_guid, line_no FROM pass_uploads)
LEFT JOIN ({{import_pass_files}}) a USING (import_guid, line_no)
GROUP BY import_guid
