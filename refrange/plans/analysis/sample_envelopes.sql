SELECT * EXCLUDE (doy_to) RENAME (doy_from AS day_of_year)
FROM (SELECT grid_ref, date_start, coalesce(location_name, '') AS location_name, {{_envelope}}
      FROM (SELECT * REPLACE (dayofyear(date_start)::INT AS day_of_year) FROM ({{_referenced_nights}})) n
      WHERE grid_ref IS NOT NULL GROUP BY ALL)
