-- The distinct lines of nightly counts, with tidied cells and their file's values.
SELECT l.* REPLACE (coalesce(l.sensitivity, u.sensitivity::VARCHAR) AS sensitivity,
                    upper(coalesce(l.entered_sref_system, u.entered_sref_system)) AS entered_sref_system),
       u.pass_definition_id AS file_definition_id, u.taxon_list_id, u.created_on, u.created_by_id
FROM (SELECT DISTINCT import_guid, line_no,
             nullif(trim(COLUMNS(* EXCLUDE (import_guid, line_no)), E' \t\r\n'), '') AS "\0"
      FROM night_uploads) l
LEFT JOIN uploads u ON u.import_guid = l.import_guid
