-- The lines of nightly counts, and whether their typed reference is readable.
SELECT *, upper(replace(entered_sref, ' ', '')) AS compact,
       regexp_extract_all(entered_sref, '\d+(\.\d+)?')::DOUBLE[] AS numbers,
       CASE entered_sref_system
           WHEN 'OSGB' THEN regexp_full_match(compact, '([SN][A-HJ-Z]|[TO][ABFGLMQRVW]|H[L-Z]|J[LMQRVW])(\d\d){0,5}')
           WHEN '4326' THEN regexp_full_match(compact, '\d+(\.\d+)?[NS]\d+(\.\d+)?[EW]|-?\d+(\.\d+)?,-?\d+(\.\d+)?')
                            AND numbers[1] <= 90 AND numbers[2] <= 180
           ELSE false END AS readable
FROM ({{_night_lines}})
