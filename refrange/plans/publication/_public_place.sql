-- Select-list items: what the public sees of a row's place. The sref is null where it cannot be blurred.
{{_ten_digit_reference}} AS exact_reference,
exact_reference[1:3] || exact_reference[8] AS square,
if(sensitivity = 2, square, entered_sref) AS sref,
if(sensitivity = 2, 'OSGB', entered_sref_system) AS sref_system,
if(sensitivity = 2, NULL, location_name) AS public_name,
if(sensitivity = 2, 10000, NULL) AS blur
