SELECT external_key, pass_definition_id, count(*) AS pass_mode_size,
       count(DISTINCT ({{RECORD}}, {{META}})) FILTER (easting + northing IS NOT NULL) AS import_mode_size,
       count(DISTINCT ({{RECORD}})) FILTER (easting + northing IS NOT NULL) AS sample_mode_size
FROM (SELECT {{_null_text_as_empty}} FROM nights)
WHERE external_key IS NOT NULL
GROUP BY ALL
