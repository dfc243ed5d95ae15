SELECT kind, import_guid, reason, count(*) AS lines, min(line_no) AS first_line
FROM (
    SELECT 'nights' AS kind, import_guid, line_no, 'invalid ' || unnest(errors) AS reason
    FROM ({{validate_night_uploads}})
    UNION ALL
    SELECT 'passes', import_guid, line_no, 'invalid ' || unnest(errors) FROM ({{validate_pass_uploads}})
    UNION ALL
    SELECT kind, import_guid, line_no, 'unresolved ' || unnest(unresolved) FROM ({{resolve_upload_lookups}})
    UNION ALL
    SELECT 'nights', import_guid, line_no, 'unreadable entered_sref' FROM ({{_placed_lines}})
    WHERE NOT readable AND entered_sref IS NOT NULL AND entered_sref_system IS NOT NULL
)
GROUP BY ALL
