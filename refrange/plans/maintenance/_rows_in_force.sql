-- The new nights, and the stored nights that they do not replace.
SELECT *, false AS autogenerated, true AS is_new FROM new_nights
UNION ALL BY NAME
SELECT *, false AS is_new FROM nights WHERE id NOT IN (SELECT id FROM new_nights)
