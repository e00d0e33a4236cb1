SELECT DISTINCT split_part(filepath, '/', -1) AS filename, filepath
FROM (
    SELECT src_path AS filepath FROM file_events
    WHERE event_type IN ('existing', 'created') AND NOT is_directory
    UNION ALL
    SELECT dest_path FROM file_events WHERE event_type = 'moved' AND NOT is_directory
)
WHERE regexp_full_match(filepath, 'data/incoming/[^/]+\.csv')
