WITH silver AS $silver_clean
SELECT 'bronze.raw_readings' AS tbl, count(*) AS n FROM raw_readings
UNION ALL
SELECT * FROM $gold_row_counts
