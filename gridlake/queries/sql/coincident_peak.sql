SELECT * FROM (
    SELECT date_trunc('month', hour)::DATE AS month, grid_id, hour AS peak_hour,
           sum(mean) OVER (PARTITION BY hour) AS total_demand_mw, mean AS grid_demand_mw,
           max(mean) OVER (PARTITION BY grid_id, month) AS own_peak_mw
    FROM $hourly_demand
)
QUALIFY rank() OVER (PARTITION BY month ORDER BY total_demand_mw DESC, peak_hour) = 1
