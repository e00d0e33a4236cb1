SELECT grid_id, date_trunc('hour', datetime) AS hour_start,
       avg(COLUMNS(* EXCLUDE (grid_id, datetime, remarks))), count(*) AS reading_count
FROM $finite_history
GROUP BY ALL
