WITH lenient AS (WITH silver AS $silver_clean FROM $daily_mix),
     strict AS (WITH silver AS $silver_strict FROM $daily_mix)
SELECT grid_id, day,
       coalesce(l.record_count, 0) AS lenient_count, coalesce(s.record_count, 0) AS strict_count,
       l.total_generation_mwh AS lenient_generation_mwh,
       s.total_generation_mwh AS strict_generation_mwh,
       CASE WHEN strict_count = 0 THEN 'lenient_only'
            WHEN lenient_count = 0 THEN 'strict_only'
            WHEN lenient_count = strict_count
                AND lenient_generation_mwh IS NOT DISTINCT FROM strict_generation_mwh THEN 'same'
            ELSE 'different' END AS verdict
FROM lenient l FULL JOIN strict s USING (grid_id, day)
