SELECT grid_id, date_trunc('hour', datetime) AS hour_start, count(*) AS reading_count,
       avg(demand_mw - generation_mw) AS avg_gap_mw,
       sum(demand_mw - generation_mw) / sum(demand_mw) * 100 AS gap_pct
FROM reading_history
WHERE isfinite(demand_mw) AND isfinite(generation_mw)
GROUP BY ALL
HAVING sum(demand_mw) > 0 AND sum(generation_mw) * 20 < sum(demand_mw) * 19
