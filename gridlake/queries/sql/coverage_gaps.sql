SELECT grid_id,
       lag(hour) OVER (PARTITION BY grid_id ORDER BY hour) + INTERVAL 1 HOUR AS gap_start,
       hour AS gap_end, date_diff('hour', gap_start, gap_end) AS missing_hours
FROM (SELECT DISTINCT grid_id, date_trunc('hour', datetime) AS hour FROM reading_history)
QUALIFY gap_start < gap_end
