WITH placed AS (
    SELECT *, left({{_ten_digit_reference}}, 2) AS square FROM nights
    WHERE external_key IS NOT NULL AND passes_summed IS NOT NULL AND square IS NOT NULL
), listed AS (
    SELECT external_key, pass_definition_id, coalesce(square, 'all') AS region, count(*) AS nights,
           list_sort(list(passes_summed)) AS totals
    FROM placed GROUP BY external_key, pass_definition_id, ROLLUP (square)
)
SELECT * EXCLUDE (totals), totals[(nights + 4) // 5] AS p20, totals[(2 * nights + 4) // 5] AS p40,
       totals[(3 * nights + 4) // 5] AS p60, totals[(4 * nights + 4) // 5] AS p80
FROM listed
