SELECT coalesce(grid_id::VARCHAR, 'all') AS grid_scope, coalesce(month, year, 'all') AS time_scope,
       count(*) AS reading_count,
       sum(list_sum([0, gas, liquid_fuel, coal])) AS fossil_mwh,
       sum(list_sum([0, hydro, solar, wind])) AS renewable_mwh,
       sum(list_sum([0, india_bheramara_hvdc, india_tripura, india_adani, nepal])) AS import_mwh,
       renewable_mwh / nullif(fossil_mwh + renewable_mwh + import_mwh, 0) * 100 AS renewable_pct,
       import_mwh / nullif(fossil_mwh + renewable_mwh + import_mwh, 0) * 100 AS import_pct
FROM (
    SELECT *, strftime(datetime, '%Y') AS year, strftime(datetime, '%Y-%m') AS month
    FROM $finite_history
)
GROUP BY ROLLUP (grid_id), ROLLUP (year, month)
HAVING count(*) > 0
