WITH deliveries AS (
    SELECT DISTINCT * EXCLUDE (batch_id, received_at, time_text, remarks, is_junk, is_usable, is_valid)
    FROM $parsed_bronze
    WHERE is_usable
), versions AS (
    SELECT DISTINCT * EXCLUDE (seq) FROM deliveries
), cells AS (
    SELECT DISTINCT grid_id, datetime, name, value
    FROM versions UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (grid_id, datetime))))
), differences AS (
    SELECT grid_id, datetime, string_agg(name, ',' ORDER BY list_position([
               'generation_mw', 'demand_mw', 'load_shedding', 'gas', 'liquid_fuel', 'coal', 'hydro',
               'solar', 'wind', 'india_bheramara_hvdc', 'india_tripura', 'india_adani', 'nepal'
           ], name)) AS differing_columns
    FROM (SELECT grid_id, datetime, name FROM cells GROUP BY ALL HAVING count(*) > 1)
    GROUP BY ALL
)
SELECT grid_id, datetime, count(*) AS delivery_count, version_count,
       min(seq) AS first_seq, max(seq) AS last_seq, differing_columns
FROM deliveries
JOIN differences USING (grid_id, datetime)
JOIN (SELECT grid_id, datetime, count(*) AS version_count FROM versions GROUP BY ALL)
    USING (grid_id, datetime)
GROUP BY ALL
