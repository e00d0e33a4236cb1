WITH observed AS (
    SELECT *, date_diff('hour', hour, lead(hour) OVER series) AS step,
           lead(mean) OVER series AS next_mean
    FROM $hourly_demand
    WINDOW series AS (PARTITION BY grid_id ORDER BY hour)
)
SELECT grid_id, hour AS hour_start, mean AS demand_mw, false AS is_filled FROM observed
UNION ALL
SELECT grid_id, hour + to_hours(k), (mean * (step - k) + next_mean * k) / step, true
FROM (SELECT *, unnest(range(1, step)) AS k FROM observed WHERE step BETWEEN 2 AND 7)
