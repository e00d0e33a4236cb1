SELECT grid_id, datetime::DATE AS day, max(demand_mw) AS peak_demand_mw,
       first(datetime ORDER BY demand_mw DESC, datetime) AS peak_at,
       CASE WHEN peak_demand_mw > 0 THEN avg(demand_mw) / peak_demand_mw END AS load_factor,
       (peak_demand_mw <= max(peak_demand_mw) OVER (
           PARTITION BY grid_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       )) IS NOT TRUE AS is_record,
       min(datetime) FILTER (remarks = 'Evening_Peak') AS marked_peak_at,
       arg_min(demand_mw, datetime) FILTER (remarks = 'Evening_Peak') AS marked_peak_mw
FROM reading_history
WHERE isfinite(demand_mw)
GROUP BY grid_id, day
