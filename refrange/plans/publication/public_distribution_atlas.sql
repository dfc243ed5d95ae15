SELECT square, external_key, year(date_start)::INT AS year,
       count(DISTINCT (easting, northing, date_start)) AS detector_nights, max(passes) AS max_passes,
       min(date_start) AS first_date, max(date_start) AS last_date
FROM (SELECT *, {{_public_place}} FROM nights)
WHERE NOT autogenerated AND sensitivity < 3 AND external_key IS NOT NULL AND passes > 0 AND square IS NOT NULL
GROUP BY ALL
