SELECT filename, arg_min(filepath, notice_id) AS filepath, min(notice_id) AS first_notice_id,
       arg_min(published_at, notice_id) AS published_at, count(*) AS notice_count
FROM $valid_notices
GROUP BY filename
