SELECT * REPLACE (CASE WHEN remarks NOT IN ('', 'NULL') THEN remarks END AS remarks)
FROM reading_history
