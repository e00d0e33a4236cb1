WITH kept AS (
    SELECT *, received_at < date_trunc('month', datetime) + INTERVAL '1 month 5 days' AS on_time
    FROM $first_arrivals
), closing AS (
    WITH silver AS (FROM kept WHERE on_time) SELECT * FROM $monthly_summary
), latest AS (
    WITH silver AS (FROM kept) SELECT * FROM $monthly_summary
), counts AS (
    SELECT grid_id, date_trunc('month', datetime)::DATE AS month,
           count(*) FILTER (on_time) AS on_time_count, count(*) FILTER (NOT on_time) AS late_count
    FROM kept
    GROUP BY ALL
)
SELECT counts.*,
       c.avg_demand_mw AS closing_avg_demand_mw, l.avg_demand_mw AS current_avg_demand_mw,
       c.peak_demand_mw AS closing_peak_demand_mw, l.peak_demand_mw AS current_peak_demand_mw,
       c.total_load_shedding_mwh AS closing_total_load_shedding_mwh,
       l.total_load_shedding_mwh AS current_total_load_shedding_mwh
FROM counts
JOIN latest l USING (grid_id, month)
LEFT JOIN closing c USING (grid_id, month)
WHERE late_count > 0
