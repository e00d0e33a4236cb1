SELECT grid_id, column_name, count(*) AS row_count,
       count(*) FILTER (value IS NULL) AS null_count, count(*) FILTER (value = '') AS empty_count,
       count(*) FILTER (value = 'nan') AS nan_text_count,
       count(*) FILTER (value = 'NULL') AS null_text_count,
       (null_count + empty_count + nan_text_count + null_text_count) / row_count * 100 AS missing_pct
FROM raw_readings UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (COLUMNS(* EXCLUDE (seq, batch_id, grid_id, received_at)))
)
GROUP BY grid_id, column_name
