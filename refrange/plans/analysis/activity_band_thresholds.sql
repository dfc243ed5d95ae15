WITH merged AS (
    SELECT external_key, pass_definition_id, month(date_start)::INT AS month, max(passes_summed) AS total
    FROM nights WHERE external_key IS NOT NULL AND passes_summed IS NOT NULL
    GROUP BY external_key, {{RECORD}}
), listed AS (
    SELECT external_key, pass_definition_id, month, count(*) AS nights, list(total ORDER BY total) AS totals
    FROM merged GROUP BY ALL
)
SELECT * EXCLUDE (totals), totals[(nights + 4) // 5] AS p20, totals[(2 * nights + 4) // 5] AS p40,
       totals[(3 * nights + 4) // 5] AS p60, totals[(4 * nights + 4) // 5] AS p80, totals[-1] AS highest,
       nights < 1000 AS small_range
FROM listed
