SELECT grid_id, date_trunc('month', hour)::DATE AS month, count(*) AS ramp_count,
       avg(abs(ramp)) AS avg_abs_ramp_mw,
       max(ramp) AS max_ramp_mw, first(hour ORDER BY ramp DESC, hour) AS max_ramp_at,
       min(ramp) AS min_ramp_mw, first(hour ORDER BY ramp, hour) AS min_ramp_at
FROM (
    SELECT b.grid_id, b.hour, b.peak - a.peak AS ramp
    FROM $hourly_demand a
    JOIN $hourly_demand b ON b.grid_id = a.grid_id AND b.hour = a.hour + INTERVAL 1 HOUR
)
GROUP BY ALL
