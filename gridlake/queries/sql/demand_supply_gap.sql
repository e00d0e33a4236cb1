SELECT grid_id, datetime::DATE AS day, count(*) AS reading_count,
       count(*) FILTER (gap > 0) AS deficit_readings,
       coalesce(sum(gap) FILTER (gap > 0), 0) AS deficit_mwh, max(gap) AS max_gap_mw,
       first(datetime ORDER BY gap DESC, datetime) AS max_gap_at,
       sum(generation_mw) / nullif(sum(demand_mw), 0) * 100 AS coverage_pct
FROM (SELECT *, demand_mw - generation_mw AS gap FROM $finite_history)
WHERE gap IS NOT NULL
GROUP BY ALL
