SELECT r.id, CASE WHEN NOT r.is_new THEN 'kept' WHEN old.id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       r.import_guid, r.external_key, r.passes, r.sensitivity, r.updated_on, old.occurrence_id,
       coalesce(old.autogenerated, false) AS autogenerated
FROM ({{_rows_in_force}}) r LEFT JOIN nights old ON old.id = r.id
