WITH incoming AS (
    SELECT * EXCLUDE (seq, batch_id, received_at, time_text, is_junk, is_usable, is_valid)
    FROM $parsed_bronze
    WHERE is_usable
    QUALIFY row_number() OVER (PARTITION BY grid_id, datetime ORDER BY seq DESC) = 1
), unchanged AS (
    SELECT * EXCLUDE (remarks) FROM incoming
    INTERSECT
    SELECT * EXCLUDE (remarks) FROM reading_history
)
SELECT *, 'kept' AS action FROM reading_history ANTI JOIN incoming USING (grid_id, datetime)
UNION ALL
SELECT i.*, CASE WHEN h.grid_id IS NULL THEN 'inserted'
                 WHEN u.grid_id IS NULL THEN 'corrected' ELSE 'confirmed' END
FROM incoming i
LEFT JOIN reading_history h ON h.grid_id = i.grid_id AND h.datetime = i.datetime
LEFT JOIN unchanged u ON u.grid_id = i.grid_id AND u.datetime = i.datetime
