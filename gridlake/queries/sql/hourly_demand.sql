-- Mean and greatest finite demand of each grid and clock hour.
SELECT grid_id, date_trunc('hour', datetime) AS hour, avg(demand_mw) AS mean, max(demand_mw) AS peak
FROM reading_history
WHERE isfinite(demand_mw)
GROUP BY ALL
