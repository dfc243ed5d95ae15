SELECT first_night_id, occurrences, date_start, date_start AS date_end, 'D' AS date_type, sref, sref_system,
       public_name AS location_name, blur AS privacy_precision, 'C' AS record_status
FROM ({{_due_nights}})
WHERE id = first_night_id
