WITH unusable AS (
    SELECT DISTINCT * FROM raw_readings
    SEMI JOIN (FROM $parsed_bronze WHERE NOT is_usable) USING (seq)
), cells AS (
    SELECT seq, name, text,
           CASE WHEN name = 'datetime'
                THEN regexp_replace(text, '^(1[3-9]|2\d|3[01])/(\d\d?)/(\d{4})', '\3-\2-\1')
                WHEN text IN ('null', 'Null', 'None', 'NA', 'N/A', 'n/a', '-', '--') THEN NULL
                WHEN regexp_full_match(text, '[+-]?([1-9]\d{0,2}(,\d{3})+|\d+)(\.\d+)?( ?MW)?')
                THEN regexp_replace(text, '[, MW]', '', 'g')
                ELSE text END AS mended,
           list_position([
               'datetime', 'generation_mw', 'demand_mw', 'load_shedding', 'gas', 'liquid_fuel',
               'coal', 'hydro', 'solar', 'wind', 'india_bheramara_hvdc', 'india_tripura',
               'india_adani', 'nepal'], name) AS place
    FROM unusable UNPIVOT INCLUDE NULLS (
        text FOR name IN (* EXCLUDE (seq, batch_id, grid_id, received_at, remarks)))
), repairs AS (
    SELECT seq, list(mended ORDER BY place) AS m,
           string_agg(name, ',' ORDER BY place) FILTER (mended IS DISTINCT FROM text)
               AS repaired_columns
    FROM cells
    GROUP BY seq
), recovered AS (
    WITH raw_readings AS (
        SELECT seq, batch_id, grid_id, received_at, m[1] AS datetime, m[2] AS generation_mw,
               m[3] AS demand_mw, m[4] AS load_shedding, m[5] AS gas, m[6] AS liquid_fuel,
               m[7] AS coal, m[8] AS hydro, m[9] AS solar, m[10] AS wind,
               m[11] AS india_bheramara_hvdc, m[12] AS india_tripura, m[13] AS india_adani,
               m[14] AS nepal, remarks
        FROM unusable JOIN repairs USING (seq)
    )
    SELECT * EXCLUDE (batch_id, received_at, time_text, is_junk, is_usable, is_valid)
    FROM $first_arrivals
)
SELECT recovered.*, repaired_columns
FROM recovered
JOIN repairs USING (seq)
ANTI JOIN $silver_clean USING (grid_id, datetime)
