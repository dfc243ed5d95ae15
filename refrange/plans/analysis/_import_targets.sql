-- The requests that name a stored import, each with its envelope.
SELECT r.*, {{_envelope}}
FROM analysis_requests r JOIN nights n ON n.import_guid = r.import_guid
GROUP BY ALL
