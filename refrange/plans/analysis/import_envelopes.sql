SELECT import_guid, {{_envelope}}
FROM (SELECT * REPLACE (dayofyear(date_start)::INT AS day_of_year) FROM nights) n
WHERE import_guid IS NOT NULL
GROUP BY import_guid
