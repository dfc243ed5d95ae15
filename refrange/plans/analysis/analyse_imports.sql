WITH {{_merged_import_cohorts}}, ranked AS (
    SELECT *, percent_rank() OVER (PARTITION BY request_id ORDER BY passes NULLS LAST) AS fraction FROM merged
)
{{_import_report_lines}}
