WITH days AS (
    SELECT grid_id, datetime::DATE AS day, avg(demand_mw) AS mean, max(demand_mw) AS peak
    FROM reading_history
    WHERE isfinite(demand_mw)
    GROUP BY ALL
)
SELECT grid_id, day, mean AS avg_demand_mw, avg(mean) OVER week AS avg_7d_mw,
       avg(mean) OVER month AS avg_30d_mw, count(*) OVER month::INT AS days_in_30d,
       max(peak) OVER month AS peak_30d_mw
FROM days
WINDOW week AS (PARTITION BY grid_id ORDER BY day RANGE INTERVAL 6 DAY PRECEDING),
       month AS (PARTITION BY grid_id ORDER BY day RANGE INTERVAL 29 DAY PRECEDING)
