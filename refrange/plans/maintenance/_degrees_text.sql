-- An expression: lat and lon written like 51.5N 2.25W.
regexp_replace(printf('%.10f', abs(lat)), '\.?0*$', '') || CASE WHEN lat < 0 THEN 'S ' ELSE 'N ' END ||
regexp_replace(printf('%.10f', abs(lon)), '\.?0*$', '') || CASE WHEN lon < 0 THEN 'W' ELSE 'E' END
