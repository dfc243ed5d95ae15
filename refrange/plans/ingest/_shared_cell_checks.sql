-- Select-list items that type and check the cells common to both kinds of line.
CASE WHEN replace(lower(sensitivity), ' ', '') IN ('1', 'open', 'shared') THEN 1
     WHEN replace(lower(sensitivity), ' ', '') IN ('2', '10kmbuffer') THEN 2
     WHEN replace(lower(sensitivity), ' ', '') IN ('3', 'sensitive') THEN 3 END AS typed_sensitivity,
CASE WHEN contains(date_start, '0000') THEN NULL
     WHEN regexp_full_match(date_start, '\d{1,2}[/-]\d{1,2}[/-]\d{4}')
     THEN try_strptime(replace(date_start, '/', '-'), '%d-%m-%Y')::DATE
     WHEN regexp_full_match(date_start, '\d{4}[/-]\d{1,2}[/-]\d{1,2}')
     THEN try_strptime(replace(date_start, '/', '-'), '%Y-%m-%d')::DATE END AS typed_date,
[CASE WHEN species IS NULL THEN 'species' END,
 CASE WHEN typed_sensitivity IS NULL THEN 'sensitivity' END,
 CASE WHEN typed_date IS NULL THEN 'date_start' END,
 CASE WHEN pass_definition IS NULL AND file_definition_id IS NULL THEN 'pass_definition' END,
 CASE WHEN detector_make IS NULL THEN 'detector_make' END,
 CASE WHEN detector_model IS NULL THEN 'detector_model' END,
 CASE WHEN wind_speed_mph IS NOT NULL AND try_cast(regexp_extract(wind_speed_mph, '^-?\d+$') AS INT) IS NULL
      THEN 'wind_speed_mph' END,
 CASE WHEN NOT regexp_full_match(temperature_c, '-?\d+(\.\d+)?')
        OR try_cast(temperature_c AS DOUBLE) NOT BETWEEN -99.99 AND 45 THEN 'temperature_c' END,
 CASE WHEN NOT regexp_full_match(detector_height_m, '-?\d+(\.\d+)?')
        OR try_cast(detector_height_m AS DOUBLE) NOT BETWEEN -99.99 AND 99.99 THEN 'detector_height_m' END
] AS shared_errors
