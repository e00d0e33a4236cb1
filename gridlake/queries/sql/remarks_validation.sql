SELECT grid_id, remarks,
       CASE WHEN strlen(remarks) > length(remarks) THEN NULL
            WHEN folded IN ('eveningpeak', 'ep') THEN 'Evening_Peak'
            WHEN folded IN ('daypeak', 'dp') THEN 'Day_Peak' END AS label,
       CASE WHEN label = remarks THEN 'valid' WHEN label IS NULL THEN 'unknown' ELSE 'variant' END
           AS status,
       row_count
FROM (
    SELECT grid_id, remarks, regexp_replace(lower(remarks), '[ _-]', '', 'g') AS folded,
           count(*) AS row_count
    FROM raw_readings
    WHERE remarks NOT IN ('', 'nan', 'NULL')
    GROUP BY ALL
)
