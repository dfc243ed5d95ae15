SELECT id AS night_id, 'must_withdraw' AS finding, sensitivity, occurrence_id, NULL::BIGINT AS exposed_by_id
FROM nights
WHERE occurrence_id IS NOT NULL AND (autogenerated OR sensitivity = 3)
UNION ALL
SELECT hidden.id, 'position_exposed', hidden.sensitivity, hidden.occurrence_id, min(shown.id)
FROM nights hidden JOIN nights shown USING (easting, northing, date_start)
WHERE NOT hidden.autogenerated AND hidden.sensitivity IN (2, 3) AND NOT shown.autogenerated AND shown.sensitivity = 1
GROUP BY ALL
