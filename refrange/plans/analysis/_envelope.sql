-- Select-list items: the envelope of a group of nights n.
min(n.day_of_year) AS doy_from, max(n.day_of_year) AS doy_to,
avg(n.easting) AS x_avg, avg(n.northing) AS y_avg,
min(n.temperature_c) AS temperature_c_low, max(n.temperature_c) AS temperature_c_high,
min(n.wind_speed_mph) AS wind_speed_mph_low, max(n.wind_speed_mph) AS wind_speed_mph_high,
list_sort(list_distinct(list(if(n.autogenerated, NULL, n.external_key)))) AS taxon_keys,
list_sort(list(DISTINCT n.pass_definition_id)) AS pass_definition_ids,
count(DISTINCT n.pass_definition_id) = 1 AS analysable
