SELECT grid_id, month, source, total_mwh,
       total_mwh / nullif(sum(total_mwh) OVER (PARTITION BY grid_id, month), 0) * 100 AS share_pct,
       rank() OVER (PARTITION BY grid_id, month ORDER BY total_mwh DESC)::INT AS source_rank
FROM (
    SELECT grid_id, date_trunc('month', datetime)::DATE AS month, source,
           coalesce(sum(value), 0) AS total_mwh
    FROM $finite_history UNPIVOT INCLUDE NULLS (value FOR source IN (
        gas, liquid_fuel, coal, hydro, solar, wind,
        india_bheramara_hvdc, india_tripura, india_adani, nepal))
    GROUP BY ALL
)
