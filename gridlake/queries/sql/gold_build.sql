SELECT d.grid_id, m.month, count(*) AS day_count, sum(record_count)::BIGINT AS record_count,
       m.avg_demand_mw, m.load_shedding_pct, m.had_outages, count(c.day) AS compared_days,
       max(generation_to_monthly_demand_ratio) AS max_ratio
FROM $daily_generation_mix d
JOIN $monthly_demand_summary m ON m.grid_id = d.grid_id AND m.month = date_trunc('month', d.day)
LEFT JOIN $daily_vs_monthly c ON c.grid_id = d.grid_id AND c.day = d.day
GROUP BY ALL
