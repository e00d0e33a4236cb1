-- The comparison table of relations named daily and monthly.
SELECT * EXCLUDE (ratio),
       coalesce(round(try_cast(ratio AS DECIMAL(30, 10)), 2)::DOUBLE, ratio)
           AS generation_to_monthly_demand_ratio
FROM (
    SELECT grid_id, day, total_generation_mwh, total_gas_mwh, total_coal_mwh, total_hydro_mwh,
           COLUMNS(['avg_demand_mw', 'peak_demand_mw', 'had_outages']) AS "month_\0",
           total_generation_mwh / (nullif(avg_demand_mw, 0) * 24) * 100 AS ratio
    FROM (SELECT *, date_trunc('month', day)::DATE AS month FROM daily)
    JOIN monthly USING (grid_id, month)
)
