SELECT grid_id, isodow(datetime)::INT AS weekday, hour(datetime)::INT AS hour_of_day,
       count(*) AS reading_count, avg(demand_mw) AS avg_demand_mw,
       avg(generation_mw) AS avg_generation_mw, avg((load_shedding > 0)::INT) * 100 AS shedding_pct
FROM $finite_history
GROUP BY ALL
