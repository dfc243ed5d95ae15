WITH checked AS (
    SELECT *, try_cast(regexp_extract(passes, '^-?\d+$') AS INT) AS typed_passes, {{_shared_cell_checks}}
    FROM ({{_night_lines}})
)
SELECT import_guid, line_no,
       list_sort(list_distinct(shared_errors || [
           CASE WHEN entered_sref IS NULL THEN 'entered_sref' END,
           CASE WHEN entered_sref_system IS NULL THEN 'entered_sref_system' END,
           CASE WHEN typed_passes IS NULL THEN 'passes' END])) AS errors,
       typed_sensitivity AS sensitivity, typed_date AS date_start, dayofyear(typed_date)::INT AS day_of_year,
       typed_passes::BIGINT AS passes
FROM checked
