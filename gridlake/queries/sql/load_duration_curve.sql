SELECT grid_id, year, exceeded_pct::INT AS exceeded_pct,
       demands[greatest((len(demands) * exceeded_pct + 99) // 100, 1)] AS demand_mw,
       len(demands) AS reading_count
FROM (
    SELECT grid_id, year(datetime)::INT AS year, list(demand_mw ORDER BY demand_mw DESC) AS demands,
           unnest(range(0, 101, 5)) AS exceeded_pct
    FROM reading_history
    WHERE isfinite(demand_mw)
    GROUP BY 1, 2
)
