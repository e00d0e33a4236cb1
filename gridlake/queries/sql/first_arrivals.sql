-- The first usable bronze row of each grid and time.
SELECT * FROM $parsed_bronze
WHERE is_usable
QUALIFY row_number() OVER (PARTITION BY grid_id, datetime ORDER BY seq) = 1
