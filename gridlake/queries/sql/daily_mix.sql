-- The daily gold table of a relation named silver. Decimals round halves away from zero.
SELECT grid_id, day,
       coalesce(round(try_cast(COLUMNS('_mwh') AS DECIMAL(30, 10)), 2)::DOUBLE, COLUMNS('_mwh')),
       record_count
FROM (
    SELECT grid_id, datetime::DATE AS day,
           sum(COLUMNS(['gas', 'liquid_fuel', 'coal', 'hydro'])) AS "total_\0_mwh",
           coalesce(sum(COLUMNS(['solar', 'wind'])), 0) AS "total_\0_mwh",
           coalesce(sum(india_bheramara_hvdc), 0) AS total_import_hvdc_mwh,
           sum(generation_mw) AS total_generation_mwh,
           count(*) AS record_count
    FROM silver
    GROUP BY ALL
)
