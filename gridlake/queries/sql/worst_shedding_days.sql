SELECT grid_id,
       row_number() OVER (PARTITION BY grid_id ORDER BY shedding_pct DESC, day)::INT AS day_rank,
       day, shedding_mwh, demand_mwh, shedding_pct
FROM (
    SELECT grid_id, datetime::DATE AS day, sum(load_shedding) AS shedding_mwh,
           sum(demand_mw) AS demand_mwh, shedding_mwh / demand_mwh * 100 AS shedding_pct
    FROM reading_history
    WHERE isfinite(load_shedding) AND isfinite(demand_mw)
    GROUP BY grid_id, day
    HAVING shedding_mwh > 0 AND demand_mwh > 0
)
QUALIFY day_rank <= 10
