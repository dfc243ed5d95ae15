-- The nights, each with the grid reference of its sample.
SELECT *, if(entered_sref_system = 'OSGB', replace(entered_sref, ' ', ''), {{_ten_digit_reference}}) AS grid_ref
FROM nights
