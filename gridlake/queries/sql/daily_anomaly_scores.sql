SELECT *, avg(avg_generation_mw) OVER month AS month_mean_mw,
       CASE WHEN count(DISTINCT avg_generation_mw) OVER month > 1
            THEN (avg_generation_mw - month_mean_mw) / stddev_samp(avg_generation_mw) OVER month
       END AS z_score,
       (abs(z_score) > 2.5) IS TRUE AS is_anomaly
FROM (
    SELECT grid_id, datetime::DATE AS day, avg(generation_mw) AS avg_generation_mw
    FROM reading_history
    WHERE isfinite(generation_mw)
    GROUP BY ALL
)
WINDOW month AS (PARTITION BY grid_id, last_day(day))
