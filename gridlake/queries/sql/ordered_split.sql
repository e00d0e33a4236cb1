SELECT CASE WHEN position <= size THEN 'part_01'
            WHEN position <= 2 * size THEN 'part_02' ELSE 'part_03' END AS part_name,
       grid_id, count(*) AS row_count, min(seq) AS first_seq, max(seq) AS last_seq
FROM (
    SELECT *, row_number() OVER (ORDER BY seq) AS position, count(*) OVER () // 3 AS size
    FROM raw_readings
)
GROUP BY ALL
