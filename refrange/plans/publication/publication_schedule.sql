SELECT id AS night_id, import_guid, row_number() OVER (ORDER BY id) AS position, (position + 1999) // 2000 AS batch,
       DATE '2024-10-31' + batch::INT AS publish_on
FROM nights
WHERE NOT autogenerated AND occurrence_id IS NULL AND sensitivity < 3
