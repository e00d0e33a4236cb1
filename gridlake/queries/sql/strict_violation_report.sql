WITH cells AS (
    FROM (SELECT DISTINCT * EXCLUDE (received_at, remarks) FROM raw_readings)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (seq, batch_id, grid_id))))
)
SELECT seq, column_name, batch_id, grid_id,
       CASE WHEN coalesce(raw_value, '') IN ('', 'nan', 'NULL') THEN
                CASE WHEN column_name IN ('datetime', 'generation_mw', 'demand_mw', 'load_shedding')
                     THEN 'missing' END
            WHEN column_name = 'datetime' THEN
                CASE WHEN datetime IS NULL THEN 'unreadable_time'
                     WHEN NOT regexp_matches(raw_value, '^\d{4}-\d\d-\d\d') THEN 'loose_time' END
            WHEN NOT regexp_full_match(
                raw_value, ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity) *')
                THEN 'junk_number'
            WHEN column_name IN ('generation_mw', 'solar', 'wind', 'india_adani', 'nepal') THEN NULL
            WHEN NOT regexp_full_match(raw_value, ' *[+-]?\d+ *')
                OR try_cast(raw_value AS INTEGER) IS NULL THEN 'not_integer'
       END AS rule,
       raw_value
FROM cells JOIN (SELECT DISTINCT seq, datetime FROM $parsed_bronze) USING (seq)
WHERE rule IS NOT NULL
