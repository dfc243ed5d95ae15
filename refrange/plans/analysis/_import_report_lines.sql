-- The lines of the import report, from relations named ranked and sizes.
SELECT request_id, night_id, location_name, entered_sref, date_start, species_key, species, passes,
       {{_report_scores}}, reference_range_size
FROM (SELECT request_id, location_name, entered_sref, entered_sref_system, easting, northing, date_start, {{SETUP}},
             {{META}}, species_key, min(night_id) AS night_id, max(species) AS species, max(passes) AS passes,
             max(fraction) AS fraction
      FROM ranked WHERE is_target AND NOT autogenerated GROUP BY ALL)
JOIN sizes USING (request_id, species_key)
