SELECT r.grid_id, datetime, demand_mw, load_shedding, remarks,
       total_generation_mwh AS day_generation_mwh, month_avg_demand_mw
FROM reading_history r
JOIN $daily_vs_monthly c ON c.grid_id = r.grid_id AND c.day = r.datetime::DATE
WHERE round(try_cast(demand_mw AS DECIMAL(30, 10)), 2)::DOUBLE = month_peak_demand_mw
