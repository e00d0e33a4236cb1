SELECT filepath, regexp_full_match(filepath, 'data/incoming/[^/]+\.csv') AS is_delivery,
       occurred_at AS last_seen_at, count(*) OVER (PARTITION BY filepath) AS event_count
FROM (
    SELECT *, src_path AS filepath, event_type NOT IN ('moved', 'deleted') AS present
    FROM file_events
    WHERE event_type IN ('existing', 'created', 'modified', 'moved', 'deleted')
    UNION ALL
    SELECT *, dest_path, true FROM file_events WHERE event_type = 'moved'
)
WHERE NOT is_directory AND starts_with(filepath, 'data/incoming/')
QUALIFY row_number() OVER (PARTITION BY filepath ORDER BY event_id DESC, present DESC) = 1
    AND present
