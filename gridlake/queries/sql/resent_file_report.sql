SELECT file_id, filepath, grid_id, min(file_id) OVER same AS original_file_id,
       count(*) OVER same AS copy_count, strlen(csv_text) AS byte_count
FROM inbox_files
WHERE csv_text IS NOT NULL
WINDOW same AS (PARTITION BY grid_id, csv_text)
QUALIFY file_id > original_file_id
