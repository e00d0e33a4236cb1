SELECT grid_id, measure, count(*) AS day_count, regr_slope(mean, day) * 365.25 AS slope_mw_per_year,
       regr_intercept(mean, day) + regr_slope(mean, day) * max(day) AS trend_end_mw,
       CASE WHEN count(DISTINCT mean) > 1 THEN corr(mean, day) ** 2 END AS r_squared
FROM (
    SELECT grid_id, measure, datetime::DATE - DATE '2024-01-01' AS day, avg(value) AS mean
    FROM $finite_history UNPIVOT (value FOR measure IN (demand_mw, generation_mw))
    GROUP BY ALL
)
GROUP BY grid_id, measure
HAVING count(*) >= 2
