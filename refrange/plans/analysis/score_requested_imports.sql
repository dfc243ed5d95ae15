SELECT * FROM ({{score_all_imports_by_species}})
WHERE import_guid IN (SELECT import_guid FROM analysis_requests WHERE kind = 'import')
