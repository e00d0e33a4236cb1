SELECT grid_id, date_trunc('month', datetime)::DATE AS month, count(*) AS reading_count,
       count(*) FILTER (step = 30) AS half_hour_steps, count(*) FILTER (step = 60) AS hour_steps,
       count(*) FILTER (step < 60 AND step <> 30) AS other_short_steps,
       count(*) FILTER (step > 60) AS long_steps, max(step) AS longest_step_minutes
FROM (
    SELECT *, (epoch_us(datetime) - epoch_us(lag(datetime) OVER series)) / 60e6 AS step
    FROM reading_history
    WINDOW series AS (PARTITION BY grid_id ORDER BY datetime)
)
GROUP BY ALL
