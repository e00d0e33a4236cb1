SELECT seq, batch_id, grid_id, datetime,
       generation_mw, demand_mw, load_shedding, gas, liquid_fuel, coal, hydro, solar, wind,
       india_bheramara_hvdc, india_tripura, india_adani, nepal,
       CASE WHEN remarks NOT IN ('', 'nan', 'NULL') THEN remarks END AS remarks
FROM $parsed_bronze
QUALIFY bool_and(is_valid) OVER (PARTITION BY batch_id)
