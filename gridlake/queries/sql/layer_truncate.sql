WITH silver AS (FROM reading_history)
SELECT tbl, n AS rows_before, 0::BIGINT AS rows_after, true AS schema_kept
FROM (FROM $gold_row_counts UNION ALL SELECT 'bronze.raw_readings', count(*) FROM raw_readings)
