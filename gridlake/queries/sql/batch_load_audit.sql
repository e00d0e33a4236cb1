SELECT batch_id, count(*) AS row_count,
       count(*) FILTER (datetime IS NULL) AS no_time_rows,
       count(*) FILTER (datetime IS NOT NULL AND is_junk) AS junk_rows,
       count(*) FILTER (is_usable AND arrival = 1) AS kept_rows,
       count(*) FILTER (is_usable AND arrival > 1) AS repeated_rows,
       min(datetime) AS first_reading, max(datetime) AS last_reading
FROM (
    SELECT *, row_number() OVER (PARTITION BY grid_id, datetime, is_usable ORDER BY seq) AS arrival
    FROM $parsed_bronze
)
GROUP BY batch_id
