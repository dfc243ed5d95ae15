-- Select-list items: all the columns of a night, with missing text made empty.
* REPLACE (coalesce(location_name, '') AS location_name, coalesce(roost_species, '') AS roost_species,
           coalesce(method_of_classification, '') AS method_of_classification,
           coalesce(analysis_software_used, '') AS analysis_software_used, coalesce(site_name, '') AS site_name)
