-- The monthly gold table of a relation named silver, with both kinds of outage flag.
SELECT grid_id, month,
       coalesce(round(try_cast(COLUMNS('_mw|_pct') AS DECIMAL(30, 10)), 2)::DOUBLE,
                COLUMNS('_mw|_pct')),
       any_shedding, net_shedding
FROM (
    SELECT grid_id, date_trunc('month', datetime)::DATE AS month,
           avg(demand_mw) AS avg_demand_mw, max(demand_mw) AS peak_demand_mw,
           avg(generation_mw) AS avg_generation_mw, avg(load_shedding) AS avg_load_shedding_mw,
           sum(load_shedding) AS total_load_shedding_mwh,
           total_load_shedding_mwh / nullif(sum(demand_mw), 0) * 100 AS load_shedding_pct,
           count(*) FILTER (load_shedding > 0) > 0 AS any_shedding,
           (total_load_shedding_mwh > 0) IS TRUE AS net_shedding
    FROM silver
    GROUP BY 1, 2
)
