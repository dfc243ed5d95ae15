-- Select-list items: how night n compares with target t, which has a single date, position and weather.
dayofyear(t.date_start) AS target_day,
abs(n.day_of_year - target_day) <= 30 OR (target_day < 30 AND n.day_of_year - target_day >= 335)
    OR (target_day > 335 AND target_day - n.day_of_year >= 335) AS in_season,
sqrt((n.easting::DOUBLE - t.easting) ^ 2 + (n.northing::DOUBLE - t.northing) ^ 2) / 1000 AS km,
t.filter_date IS NOT TRUE OR in_season AS season_ok,
t.filter_spatial_km IS NULL OR km < t.filter_spatial_km AS radius_ok,
t.filter_detector_make_id IS NULL OR n.detector_make_id = t.filter_detector_make_id AS make_ok,
t.filter_temp IS NOT TRUE OR abs(n.temperature_c - t.temperature_c) <= 2 AS temperature_ok,
t.filter_wind IS NOT TRUE OR abs(n.wind_speed_mph - t.wind_speed_mph) <= 2 AS wind_ok
