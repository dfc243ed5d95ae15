-- A condition: night n passes the filters, other than make, of target t with an envelope.
list_contains(t.pass_definition_ids, n.pass_definition_id)
AND (t.filter_spatial_km IS NULL
     OR sqrt((n.easting - t.x_avg) ^ 2 + (n.northing - t.y_avg) ^ 2) / 1000 < t.filter_spatial_km)
AND (t.filter_date IS NOT TRUE OR greatest(t.doy_from - n.day_of_year, n.day_of_year - t.doy_to) <= 30)
AND (t.filter_temp IS NOT TRUE
     OR greatest(t.temperature_c_low - n.temperature_c, n.temperature_c - t.temperature_c_high) <= 2)
AND (t.filter_wind IS NOT TRUE
     OR greatest(t.wind_speed_mph_low - n.wind_speed_mph, n.wind_speed_mph - t.wind_speed_mph_high) <= 2)
