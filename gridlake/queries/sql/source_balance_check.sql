SELECT grid_id, datetime, generation_mw, coalesce(list_sum(sources), 0) AS source_sum_mw,
       generation_mw - source_sum_mw AS imbalance_mw,
       (10 - list_count(sources))::INT AS missing_sources
FROM (
    SELECT *, [gas, liquid_fuel, coal, hydro, solar, wind,
               india_bheramara_hvdc, india_tripura, india_adani, nepal] AS sources
    FROM $finite_history
)
WHERE abs(imbalance_mw) * 50 > abs(generation_mw)
