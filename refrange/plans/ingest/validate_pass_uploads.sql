WITH checked AS (
    SELECT *,
           try_cast(regexp_extract(lat, '^-?\d+(\.\d+)?$') AS DOUBLE) AS any_lat,
           try_cast(regexp_extract(lon, '^-?\d+(\.\d+)?$') AS DOUBLE) AS any_lon,
           CASE WHEN abs(any_lat) <= 90 THEN any_lat END AS typed_lat,
           CASE WHEN abs(any_lon) <= 180 THEN any_lon END AS typed_lon,
           try_cast(regexp_extract(number_of_bats, '^-?\d+$') AS INT) AS typed_bats,
           strftime(try_strptime(regexp_extract(pass_time, '^\d\d?:\d\d(:\d\d)?$'), ['%H:%M:%S', '%H:%M']),
                    '%H:%M:%S') AS typed_time,
           {{_shared_cell_checks}}
    FROM ({{_pass_lines}})
)
SELECT import_guid, line_no,
       list_sort(list_distinct(shared_errors || [
           CASE WHEN typed_lat IS NULL THEN 'lat' END,
           CASE WHEN typed_lon IS NULL THEN 'lon' END,
           CASE WHEN typed_time IS NULL THEN 'pass_time' END,
           CASE WHEN typed_bats IS NULL THEN 'number_of_bats' END,
           CASE WHEN detector_identity IS NULL THEN 'detector_identity' END])) AS errors,
       typed_lat AS lat, typed_lon AS lon, typed_sensitivity AS sensitivity, typed_date AS date_start,
       typed_time AS pass_time, typed_bats AS number_of_bats
FROM checked
