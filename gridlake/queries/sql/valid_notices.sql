-- Each distinct notice whose payload is a JSON object with both fields as strings.
SELECT DISTINCT notice_id, published_at,
       notice ->> 'filepath' AS filepath, notice ->> 'filename' AS filename
FROM (SELECT *, try_cast(try(decode(payload)) AS JSON) AS notice FROM file_notices)
WHERE json_type(notice, 'filepath') = 'VARCHAR' AND json_type(notice, 'filename') = 'VARCHAR'
