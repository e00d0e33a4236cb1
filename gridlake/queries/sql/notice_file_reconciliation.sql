SELECT filepath,
       CASE WHEN file_id IS NULL THEN 'gone'
            WHEN count(notice_id) > 0 THEN 'announced'
            WHEN regexp_full_match(filepath, 'data/incoming/[^/]+\.csv') THEN 'unannounced'
            ELSE 'ignored' END AS status,
       file_id, count(notice_id) AS notice_count, min(published_at) AS first_published_at
FROM inbox_files FULL JOIN $valid_notices USING (filepath)
GROUP BY filepath, file_id
