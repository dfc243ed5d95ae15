WITH ranked AS (
    SELECT *, percent_rank() OVER (PARTITION BY external_key, pass_definition_id ORDER BY passes_summed) AS fraction
    FROM nights WHERE external_key IS NOT NULL AND passes_summed IS NOT NULL
)
SELECT import_guid, location_name, external_key, pass_definition_id, count(*) AS nights,
       count(*) FILTER (fraction < 0.2) AS low,
       count(*) FILTER (fraction >= 0.2 AND fraction < 0.4) AS low_medium,
       count(*) FILTER (fraction >= 0.4 AND fraction < 0.6) AS medium,
       count(*) FILTER (fraction >= 0.6 AND fraction < 0.8) AS medium_high,
       count(*) FILTER (fraction >= 0.8) AS high,
       100 * median(fraction) AS median_percentile, max(passes_summed) AS max_passes
FROM ranked
WHERE NOT autogenerated
GROUP BY ALL
